"""Structured Streaming forms of the feed, firehose, link-event and tweet jobs, and of their counters.

Each job reads its input table as a file stream and processes every micro-batch in
``foreachBatch`` with the same DataFrame operators as the batch jobs. Side effects are made safe
to repeat: every micro-batch writes its outputs under ``epoch=<batch id>`` with overwrite, so a
micro-batch replayed after a failure replaces its own earlier output, and state that crosses
micro-batches (a feed's baseline snapshot, a partition's high-water mark, the next batch number)
is either stored per epoch or kept by Spark's state store under the checkpoint. Restarting a job
with the same ``out_dir`` resumes from its checkpoint and emits nothing twice.

``trigger_once=True`` runs over the files available now and stops (``availableNow``); otherwise
the query keeps running at ``interval``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkharvest.operators import crawl, feeds as FD, posts, tweets as TW
from linkharvest.operators.numbering import global_row_number
from linkharvest.session import prepare_session
from linkharvest.sinks.archives import write_gzip_archive
from linkharvest.sinks.delivery import deliver_batches
from linkharvest.sinks.warc import write_warc
from linkharvest.sources.rss import parse_feed_snapshots


def file_stream(spark: SparkSession, folder: str, pattern: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files in ``folder`` whose names match ``pattern`` as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def run_stream(query_writer, out_dir: str, trigger_once: bool, interval: str):
    writer = query_writer.option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=interval)
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All per-epoch outputs under ``path`` (an empty frame when nothing was written yet). Any other
    fault is raised: taken for an empty store, it would make a stream start over."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", epoch long")


def before_epoch(spark: SparkSession, path: str, epoch: int, schema: str) -> DataFrame:
    """What the micro-batch before ``epoch`` stored under ``path``; a replay finds the same."""
    return spark.read.parquet(f"{path}/epoch={epoch - 1}") if epoch else spark.createDataFrame([], schema)


# --- news feeds ---------------------------------------------------------------------------

_LINK_ROWS = "feed string, snapshot_id string, pos int, url string"


def _feed_batch(spark: SparkSession, out_dir: str, sender):
    def process(batch: DataFrame, epoch: int) -> None:
        parsed = parse_feed_snapshots(batch).where(F.col("reject").isNull())
        parsed.select("feed", "snapshot_id", "pos", "url").write.mode("overwrite").parquet(f"{out_dir}/parsed/epoch={epoch}")
        parsed = spark.read.parquet(f"{out_dir}/parsed/epoch={epoch}")
        baseline = before_epoch(spark, f"{out_dir}/baseline", epoch, _LINK_ROWS)
        base_ids = baseline.groupBy("feed").agg(F.max("snapshot_id").alias("_base"))
        dated = parsed.join(base_ids, "feed", "left")
        fresh = dated.where(F.col("_base").isNull() | (F.col("snapshot_id") > F.col("_base"))).drop("_base")
        # older than what its feed was last compared with: kept aside, since its links were judged without it
        late = dated.where(F.col("snapshot_id") < F.col("_base")).select("feed", "snapshot_id", "pos", "url")
        late.write.mode("overwrite").parquet(f"{out_dir}/late/epoch={epoch}")
        rows = baseline.unionByName(fresh)
        pairs = FD.snapshot_pairs(rows)
        links = rows.where(F.col("pos") >= 0).select("feed", "snapshot_id", "pos", "url")
        fresh_ids = fresh.select("feed", "snapshot_id").distinct()
        new = FD.new_links_positional(links, pairs.join(fresh_ids, ["feed", "snapshot_id"], "left_semi"))
        new = FD.schedule_batches(new)
        new.write.mode("overwrite").parquet(f"{out_dir}/emitted/epoch={epoch}")
        emitted = spark.read.parquet(f"{out_dir}/emitted/epoch={epoch}")
        reqs = emitted.select(
            F.col("feed").alias("job"), F.col("snapshot_id").alias("shard"), "pos",
            F.col("url").alias("u"), F.lit(None).cast("string").alias("v"),
        )
        deliver_batches(
            spark, crawl.batch_numbered(crawl.number_requests(reqs, ["job", "shard"], ["pos"]), ["job", "shard"], 500),
            f"{out_dir}/delivery/epoch={epoch}", sender=sender, replace=True,
        )
        emitted.groupBy("feed", "snapshot_id").agg(
            F.concat(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "url"))), lambda x: x["url"]), "\n"), F.lit("\n")).alias("text")
        ).write.mode("overwrite").parquet(f"{out_dir}/schedule_log/epoch={epoch}")
        # the new baseline: the last parsed snapshot of every feed, stored only after its links were
        # delivered
        last = rows.groupBy("feed").agg(F.max("snapshot_id").alias("snapshot_id"))
        rows.join(last, ["feed", "snapshot_id"]).write.mode("overwrite").parquet(f"{out_dir}/baseline/epoch={epoch}")

    return process


def run_feed_stream(
    spark: SparkSession, source_dir: str, pattern: str, out_dir: str, sender=None,
    trigger_once: bool = True, interval: str = "5 minutes", files_per_trigger: int = 1,
):
    """Diff each arriving snapshot against the stored baseline of its feed, deliver its new
    links in batches, write the schedule log, then advance the baseline. The links of a snapshot that
    arrives after a newer one of its feed are not scheduled but stored under ``late``."""
    prepare_session(spark)
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    stream = file_stream(spark, source_dir, pattern, schema, files_per_trigger)
    return run_stream(stream.writeStream.foreachBatch(_feed_batch(spark, out_dir, sender)), out_dir, trigger_once, interval)


def feed_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """All links emitted so far by :func:`run_feed_stream`."""
    return epochs(spark, f"{out_dir}/emitted", _LINK_ROWS + ", batch_no int").drop("epoch")


# --- blog firehose ------------------------------------------------------------------------

_REQ_ROWS = "capture_file string, line_no long, u string, v string"


def _firehose_batch(spark: SparkSession, out_dir: str, sender):
    def process(batch: DataFrame, epoch: int) -> None:
        lines = posts.non_blank_lines(batch)
        write_gzip_archive(
            spark, lines.select("capture_file", "line_no", "received_at", "line"),
            f"{out_dir}/archive/epoch={epoch}", f"firehose-{epoch:06d}", ["capture_file", "line_no"], "received_at",
            replace=True,
        )
        decoded = posts.firehose_posts(lines)
        posts.invalid_lines(decoded).write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch}")
        reqs = posts.post_crawl_requests(posts.post_activity(decoded)).select("capture_file", "line_no", "u", "v")
        reqs.write.mode("overwrite").parquet(f"{out_dir}/emitted/epoch={epoch}")
        emitted = spark.read.parquet(f"{out_dir}/emitted/epoch={epoch}")
        # every pending post of the micro-batch goes in one batch
        one = emitted.select(
            F.lit("blog-posts").alias("job"), F.lit(str(epoch)).alias("shard"), "capture_file", "line_no", "u", "v"
        )
        numbered = global_row_number(spark, one, ["capture_file", "line_no"], "req_no")
        n = max(1, emitted.count())
        deliver_batches(spark, crawl.batch_numbered(numbered, ["job", "shard"], n), f"{out_dir}/delivery/epoch={epoch}", sender=sender, replace=True)

    return process


def run_firehose_stream(
    spark: SparkSession, source_dir: str, pattern: str, out_dir: str, sender=None,
    trigger_once: bool = True, interval: str = "1 minute", files_per_trigger: int = 1,
):
    """Archive each micro-batch's non-blank lines before parsing them, then submit its posts."""
    prepare_session(spark)
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    stream = file_stream(spark, source_dir, pattern, schema, files_per_trigger)
    return run_stream(stream.writeStream.foreachBatch(_firehose_batch(spark, out_dir, sender)), out_dir, trigger_once, interval)


def firehose_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """All crawl requests emitted so far by :func:`run_firehose_stream`."""
    return epochs(spark, f"{out_dir}/emitted", _REQ_ROWS).drop("epoch")


# --- link events on the links topic -------------------------------------------------------

_EVENT_SCHEMA = "article string, editor string, delta string, comment string, language string, now long, links array<string>"
_LINK_REQ_ROWS = "article string, now long, pos int, u string, v string, batch_no long"


def _link_batch(spark: SparkSession, out_dir: str, sender, batch_size: int):
    def process(batch: DataFrame, epoch: int) -> None:
        parsed = batch.select(
            "seq", F.from_json("value", _EVENT_SCHEMA + ", _corrupt string", {"columnNameOfCorruptRecord": "_corrupt"}).alias("e")
        )
        ok = F.col("e").isNotNull() & F.col("e._corrupt").isNull() & F.col("e.links").isNotNull()
        parsed.where(~F.coalesce(ok, F.lit(False))).agg(F.count(F.lit(1)).alias("invalid")).write.mode("overwrite").parquet(
            f"{out_dir}/invalid_counts/epoch={epoch}"
        )
        events = parsed.where(ok).select("seq", "e.*").drop("_corrupt")
        reqs = events.select("seq", "article", "now", "language", F.posexplode("links").alias("pos", "link")).where(
            crawl.is_useful()
        ).select("seq", "article", "now", F.col("pos").cast("int"), F.col("link").alias("u"), crawl.article_referrer().alias("v"))
        numbered = global_row_number(spark, reqs, ["seq", "pos"], "req_no")
        counter = epochs(spark, f"{out_dir}/next_batch", "next_batch long").where(F.col("epoch") < epoch)
        start = counter.agg(F.max("next_batch")).first()[0] or 0
        # request numbers continue after the last batch of earlier micro-batches, so batch
        # numbers are unique across the stream
        out = numbered.withColumn("req_no", (F.col("req_no") + F.lit(start * batch_size)).cast("long"))
        out = out.withColumn("batch_no", F.floor(F.col("req_no") / batch_size).cast("long"))
        out.select("article", "now", "pos", "u", "v", "batch_no", "req_no").write.mode("overwrite").parquet(
            f"{out_dir}/emitted/epoch={epoch}"
        )
        emitted = spark.read.parquet(f"{out_dir}/emitted/epoch={epoch}")
        keyed = emitted.select(F.lit("wiki-links").alias("job"), F.lit("0").alias("shard"), "req_no", "u", "v")
        # the body lists the batch's requests in request order
        grouped = crawl.batch_numbered(keyed, ["job", "shard"], batch_size)
        deliver_batches(spark, grouped, f"{out_dir}/delivery/epoch={epoch}", sender=sender, replace=True)
        last = emitted.agg(F.max("batch_no")).first()[0]
        nxt = start if last is None else last + 1
        spark.createDataFrame([(int(nxt),)], "next_batch long").write.mode("overwrite").parquet(
            f"{out_dir}/next_batch/epoch={epoch}"
        )

    return process


def run_link_stream(
    spark: SparkSession, source_dir: str, pattern: str, out_dir: str, sender=None, batch_size: int = 100,
    trigger_once: bool = True, interval: str = "30 seconds", files_per_trigger: int = 1,
):
    """Turn link-event messages (``seq`` arrival order, ``value`` JSON) into crawl requests
    delivered in batches of at most ``batch_size``; invalid JSON is skipped and counted."""
    prepare_session(spark)
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    stream = file_stream(spark, source_dir, pattern, schema, files_per_trigger)
    writer = stream.writeStream.foreachBatch(_link_batch(spark, out_dir, sender, batch_size))
    return run_stream(writer, out_dir, trigger_once, interval)


def link_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """All crawl requests emitted so far by :func:`run_link_stream`."""
    return epochs(spark, f"{out_dir}/emitted", _LINK_REQ_ROWS + ", req_no long").select(
        "article", "now", "pos", "u", "v", "batch_no"
    )


# --- tweet archive ------------------------------------------------------------------------

_MARKS = "topic string, partition int, high_water long"


def _above_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Records that are no replays: neither of earlier micro-batches (``marks``) nor of earlier records."""
    # one row per topic partition, a number fixed by the topic's configuration
    known = F.broadcast(marks.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "high_water"))
    marked = records.join(known, F.col("topic").eqNullSafe(F.col("_topic")) & F.col("partition").eqNullSafe(F.col("_partition")), "left")
    new = marked.where(F.col("high_water").isNull() | (F.col("offset") > F.col("high_water")))
    return TW.drop_replayed(new.select(*records.columns))


def run_tweet_stream(
    spark: SparkSession, source_dir: str, pattern: str, out_dir: str,
    size_limit: int = 1_000_000_000, time_limit: float = 43_200,
    trigger_once: bool = True, interval: str = "1 minute", files_per_trigger: int = 1,
):
    """Archive tweets to WARC files per micro-batch, skipping replays. Each micro-batch stores the
    high-water mark of every topic partition, which the next one starts from."""
    prepare_session(spark)
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    stream = file_stream(spark, source_dir, pattern, schema, files_per_trigger)

    def process(batch: DataFrame, epoch: int) -> None:
        TW.tweet_payloads(batch).write.mode("overwrite").parquet(f"{out_dir}/payloads/epoch={epoch}")
        arrived = TW.tweet_warc_records(spark.read.parquet(f"{out_dir}/payloads/epoch={epoch}"))
        arrived = arrived.withColumn("_key", F.concat_ws("/", "topic", F.col("partition").cast("string")))
        marks = before_epoch(spark, f"{out_dir}/high_water", epoch, _MARKS)
        _above_marks(arrived, marks).write.mode("overwrite").parquet(f"{out_dir}/records/epoch={epoch}")
        recs = spark.read.parquet(f"{out_dir}/records/epoch={epoch}")
        write_warc(
            spark, recs, f"{out_dir}/warc/epoch={epoch}", "_key", ["timestamp", "offset"], "offset", "timestamp",
            size_limit, time_limit, batch_id=f"{epoch:06d}", replace=True,
        )
        TW.with_digest(recs).drop("_key").write.mode("overwrite").parquet(f"{out_dir}/emitted/epoch={epoch}")
        reached = marks.unionByName(recs.select("topic", "partition", F.col("offset").alias("high_water")))
        reached.groupBy("topic", "partition").agg(F.max("high_water").alias("high_water")).write.mode("overwrite").parquet(
            f"{out_dir}/high_water/epoch={epoch}"
        )

    return run_stream(stream.writeStream.foreachBatch(process), out_dir, trigger_once, interval)


def tweet_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records archived so far by :func:`run_tweet_stream`."""
    return spark.read.parquet(f"{out_dir}/emitted").drop("epoch")


# --- counters over event time -------------------------------------------------------------

_COUNT_ROWS = "metric string, w long, n long"


def run_counter_stream(
    spark: SparkSession, source_dir: str, pattern: str, out_dir: str, every: str = "5 minutes",
    trigger_once: bool = True, interval: str = "1 minute", files_per_trigger: int = 1,
):
    """Count firehose lines (and invalid ones) per epoch-aligned window of event time.

    Each micro-batch stores its own lines' counts, which add up to those of the windows. So a line
    counts once, however late it comes, and corrects windows already reported.
    """
    prepare_session(spark)
    step = _seconds(every)

    def process(batch: DataFrame, epoch: int) -> None:
        lines = posts.firehose_posts(batch).select((F.floor(F.unix_seconds("received_at") / step) * step).alias("w"), "valid")
        counts = lines.groupBy("w").agg(F.count("*").alias("lines"), F.count_if(~F.col("valid")).alias("invalid"))
        counts = counts.unpivot("w", ["lines", "invalid"], "metric", "n").where("n > 0")
        counts.select("metric", "w", "n").write.mode("overwrite").parquet(f"{out_dir}/windows/epoch={epoch}")

    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    stream = file_stream(spark, source_dir, pattern, schema, files_per_trigger)
    return run_stream(stream.writeStream.foreachBatch(process), out_dir, trigger_once, interval)


def _seconds(every: str) -> int:
    amount, unit = every.split()
    return int(amount) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]


def counter_stream_output(spark: SparkSession, out_dir: str, base: str = "firehose", every: str = "5 minutes") -> DataFrame:
    """Cumulative series from the stored window counts: all counts of each window, idle windows
    filled, running totals per metric."""
    step = _seconds(every)
    stored = epochs(spark, f"{out_dir}/windows", _COUNT_ROWS)
    latest = stored.groupBy("metric", "w").agg(F.sum("n").alias("n"))
    per_metric = latest.groupBy("metric").agg(F.min("w").alias("lo"), F.max("w").alias("hi"))
    everywhere = Window.partitionBy()
    bounded = per_metric.select("metric", F.min("lo").over(everywhere).alias("lo"), F.max("hi").over(everywhere).alias("hi"))
    grid = bounded.select("metric", F.explode(F.sequence("lo", "hi", F.lit(step).cast("long"))).alias("w"))
    filled = grid.join(latest, ["metric", "w"], "left").fillna(0, ["n"])
    running = Window.partitionBy("metric").orderBy("w").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = filled.select("metric", (F.col("w") + step).alias("end_s"), F.sum("n").over(running).cast("bigint").alias("total"))
    return series.select(
        "metric",
        F.timestamp_seconds("end_s").alias("window_end"),
        "total",
        F.format_string(f"{base}.%s %d %d", F.col("metric"), F.col("total"), F.col("end_s")).alias("line"),
    )
