"""Pairs two streams, edit notices and the lookups made for them, and emits a link event for each
edit whose lookup found links.

Each micro-batch stores the notices that still wait for an answer, and the answers that a notice may
still come for; so either stream may run ahead of the other, by any time. The next one joins what
arrives with them. A notice gets the earliest successful answer at or after its receipt, as in
:func:`linkharvest.operators.lookups.pair_lookups`. It is forgotten when it has waited for
``wait_hours``.

Each stream must come in order of its time, up to ``lateness_hours`` for notices; answers to one URL
must be in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators import edits, lookups
from linkharvest.operators.topics import link_event_json
from linkharvest.session import cut_lineage, prepare_session
from linkharvest.streaming.jobs import before_epoch, epochs, run_stream

_DETAILS = ["article", "editor", "delta", "comment", "language"]
_EVENT = "line_id string, article string, editor string, delta string, comment string, language string, now long, links array<string>"
_WAITING = "api_url string, received_at timestamp, line_id string, article string, editor string, delta string, comment string, language string"
_ANSWERS = "api_url string, fetched_at timestamp, body string, error string"
_SEEN = "line_id string, received_at timestamp"
#: the latest time of each stream, in microseconds
_REACHED = "notices long, answers long"

_HOUR_US = 3_600_000_000


def arrivals(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned lookups (as :func:`edits.edit_api_requests` gives them) and successful API responses as
    one stream; ``line_id`` is null for responses."""
    notices = requests.where("line_id is not null").select("api_url", "received_at", "line_id", *_DETAILS)
    answers = responses.where("error is null").select("api_url", "fetched_at", "body", "error")
    return notices.unionByName(answers, allowMissingColumns=True)


def _pair_batch(spark: SparkSession, out_dir: str, wait_hours: int, lateness_hours: int):
    def horizon(reached: tuple) -> int | None:
        """Neither stream brings notices from before this time any more."""
        return None if None in reached else min(reached) - lateness_hours * _HOUR_US

    def since(time: str, start: int | None):
        return F.lit(True) if start is None else F.unix_micros(time) >= start

    def process(batch: DataFrame, epoch: int) -> None:
        def store(rows: DataFrame, name: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/epoch={epoch}")
            return spark.read.parquet(f"{out_dir}/{name}/epoch={epoch}")

        before = lambda name, schema: before_epoch(spark, f"{out_dir}/{name}", epoch, schema)
        latest = Observation()  # taken while the batch is stored
        times = [F.max(F.unix_micros("received_at")).alias("notices"), F.max(F.unix_micros("fetched_at")).alias("answers")]
        arrived = store(batch.observe(latest, *times), "arrived")
        earlier = tuple(before("reached", _REACHED).first() or (None, None))
        reached = tuple(max((t for t in pair if t is not None), default=None) for pair in zip(earlier, map(latest.get.get, ("notices", "answers"))))

        seen = before("seen", _SEEN)
        notices = arrived.where(F.col("line_id").isNotNull() & since("received_at", horizon(earlier))).dropDuplicates(["line_id"])
        notices = notices.join(seen, "line_id", "left_anti").select("api_url", "received_at", "line_id", *_DETAILS)
        answers = before("answers", _ANSWERS).unionByName(arrived.where("line_id is null").select("api_url", "fetched_at", "body", "error"))
        paired = cut_lineage(lookups.pair_times(before("waiting", _WAITING).unionByName(notices), answers), spark, "lookup_pairs")

        delay = F.unix_micros("fetched_at") - F.unix_micros("received_at")
        found = lookups.answer_links(paired.where(delay <= wait_hours * _HOUR_US), answers)
        events = store(lookups.link_events_from_pairs(found), "events")
        store(events.select(F.lit("wiki-links").alias("topic"), link_event_json(events).alias("value")), "topic")

        start = horizon(reached)
        unanswered = paired.where("fetched_at is null").drop("fetched_at")
        store(unanswered.where(since("received_at", None if start is None else start - wait_hours * _HOUR_US)), "waiting")
        # only the last hours are looked through for repeats again, not the whole batch
        recent = seen.unionByName(arrived.where("line_id is not null").select("line_id", "received_at")).where(since("received_at", start))
        store(recent.dropDuplicates(["line_id"]), "seen")
        store(answers.where(since("fetched_at", start)), "answers")
        store(spark.createDataFrame([reached], _REACHED), "reached")

    return process


def run_link_event_stream(
    spark: SparkSession, notice_dir: str, response_dir: str, channels: DataFrame, out_dir: str,
    trigger_once: bool = True, interval: str = "1 minute", files_per_trigger: int = 1000,
    wait_hours: int = 24, lateness_hours: int = 6,
):
    """Runs the edit job over Parquet files that land in ``notice_dir`` and ``response_dir``.

    Notices are filtered as in the batch job; repeated notices and responses have no effect. Each
    micro-batch writes its events below ``out_dir`` as rows and as messages of the links topic; a
    repeated micro-batch replaces its own. Started again with the same ``out_dir``, the job continues
    where it stopped.
    """
    prepare_session(spark)
    files = lambda folder: spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
    notices = edits.job_notices(files(notice_dir), channels)
    kept = edits.human_edits(edits.article_edits(edits.parse_edit_notices(notices)))
    stream = arrivals(edits.edit_api_requests(kept), files(response_dir))
    return run_stream(stream.writeStream.foreachBatch(_pair_batch(spark, out_dir, wait_hours, lateness_hours)), out_dir, trigger_once, interval)


def link_events_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """All events that :func:`run_link_event_stream` has emitted."""
    return epochs(spark, f"{out_dir}/events", _EVENT).drop("epoch")
