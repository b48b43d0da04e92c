"""Wiki edit jobs: from announced edit notices to link events, crawl requests and batches.

Each public function takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns the job's result as a DataFrame.

Flow of the whole job: monitored notices -> parsed edits -> article edits by humans -> one
planned lookup per edit -> paired with its response (forward as-of join) -> link events ->
useful links as crawl requests -> batches of 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators import crawl, edits, lookups
from linkharvest.operators.dimensions import broadcast_if_small
from linkharvest.operators.numbering import global_row_number
from linkharvest.session import cut_lineage, prepare_session, work_dir
from linkharvest.sinks.delivery import deliver_batches
from linkharvest.sinks.topics import publish_messages
from linkharvest.sources.tables import read_table

WIKI_LINKS_TOPIC = "wiki-links"
WIKI_IRC_TOPIC = "wiki-irc"
WIKI_BATCH_SIZE = 100


def _notices(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "edit_notices")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return edits.parse_edit_notices(_notices(spark, data_dir))


def parse_edit_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsable notice as a structured edit (repeats kept); the others are written to the
    shared work area with their reason."""
    notice_parse_rejects(spark, data_dir).write.parquet(work_dir(spark, "notice_rejects"))
    return _parsed(spark, data_dir).drop("channel")


def notice_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of notices that cannot be parsed, with the reason."""
    return edits.notice_parse_rejects(_notices(spark, data_dir))


def article_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed edits to articles (no colon in the title)."""
    return edits.article_edits(_parsed(spark, data_dir)).select("line_id", "article", "user", "language")


def human_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed edits not made by bots."""
    return edits.human_edits(_parsed(spark, data_dir)).select("line_id", "flags", "user")


def edit_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One planned API lookup per parsed edit."""
    return edits.edit_api_requests(_parsed(spark, data_dir)).select("line_id", "kind", "api_url")


def monitored_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices from the announcer on a channel of an enabled tier."""
    return edits.monitored_edits(_notices(spark, data_dir), read_table(spark, data_dir, "wiki_channels"))


def edit_notice_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each notice with the channel and language it is processed under."""
    return edits.edit_notice_replay(_notices(spark, data_dir))


def bot_share_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot and non-article shares per channel among parsed monitored notices."""
    monitored = edits.monitored_edits(_notices(spark, data_dir), read_table(spark, data_dir, "wiki_channels"))
    return edits.bot_share_by_channel(edits.parse_edit_notices(monitored))


def diff_added_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs in the added lines of every compare response."""
    prepare_session(spark)
    return lookups.diff_added_links(read_table(spark, data_dir, "api_responses"))


def page_external_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of every parse response's external-links list."""
    prepare_session(spark)
    return lookups.page_external_links(read_table(spark, data_dir, "api_responses"))


def _planned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned lookup of every parsed notice (no filters), once per line."""
    return edits.edit_api_requests(_parsed(spark, data_dir).dropDuplicates(["line_id"]))


def link_events_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link events of all parsed notices whose paired response yields links."""
    paired = lookups.pair_lookups(_planned(spark, data_dir), read_table(spark, data_dir, "api_responses"))
    return lookups.link_events_from_pairs(paired).select(
        "line_id", "article", "editor", "language", "now", "links"
    )


def _staged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairing, staged once: the latency statistics read it several times."""
    planned = _planned(spark, data_dir).select("api_url", "kind", "received_at")
    paired = lookups.pair_times(planned, read_table(spark, data_dir, "api_responses")).drop("api_url")
    return cut_lineage(paired, spark, "lookup_pairs")


def lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-to-response delays per lookup kind with exact nearest-rank quantiles."""
    return lookups.lookup_latency(_staged_pairs(spark, data_dir))


def lookup_latency_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-to-response delays per channel tier and lookup kind."""
    notices = _notices(spark, data_dir).withColumn("channel", edits.channel_used())
    planned = edits.edit_api_requests(edits.parse_edit_notices(notices).dropDuplicates(["line_id"]))
    paired = lookups.pair_times(planned.select("channel", "api_url", "kind", "received_at"), read_table(spark, data_dir, "api_responses"))
    tiers = broadcast_if_small(read_table(spark, data_dir, "wiki_channels").select("channel", "tier"))
    paired = paired.join(tiers, "channel", "left").select("tier", "kind", "received_at", "fetched_at")
    return lookups.lookup_latency_by_tier(cut_lineage(paired, spark, "lookup_pairs"))


def lookup_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of API responses that the edit job cannot use, with the reason."""
    prepare_session(spark)
    return lookups.response_rejects(read_table(spark, data_dir, "api_responses"))


def lookup_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of planned API lookups answered, per language, lookup kind and UTC day."""
    planned = _planned(spark, data_dir).select("api_url", "language", "kind", "received_at")
    return lookups.lookup_coverage_daily(lookups.pair_times(planned, read_table(spark, data_dir, "api_responses")))


def approx_lookup_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-to-response delay quantiles per lookup kind from a mergeable sketch."""
    return lookups.approx_lookup_latency_quantiles(_staged_pairs(spark, data_dir))


def _job_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookups that the edit job plans: one per kept notice that is a human edit of an article."""
    prepare_session(spark)
    notices = edits.job_notices(read_table(spark, data_dir, "edit_notices"), read_table(spark, data_dir, "wiki_channels"))
    kept = edits.human_edits(edits.article_edits(edits.parse_edit_notices(notices))).dropDuplicates(["line_id"])
    return edits.edit_api_requests(kept)


def job_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edit job's link events: its lookups, each paired with the earliest successful response at or
    after the notice's receipt."""
    paired = lookups.pair_lookups(_job_lookups(spark, data_dir), read_table(spark, data_dir, "api_responses"))
    return lookups.link_events_from_pairs(paired, keep=["received_at"])


def wiki_link_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer job: link events of the monitored human article edits, published as JSON on the
    links topic, with raw notices published on the notice topic; unsent messages are kept."""
    events = cut_lineage(job_link_events(spark, data_dir).drop("received_at"), spark, "wiki_link_events")
    out = work_dir(spark, "wiki_link_event_log")
    event_json = events.select(
        F.lit(WIKI_LINKS_TOPIC).alias("topic"),
        F.to_json(
            F.struct("article", "editor", "delta", "comment", "language", "now", "links"), {"ignoreNullFields": "false"}
        ).alias("value"),
    )
    publish_messages(event_json, f"{out}/topics", f"{out}/dead_letter")
    raw = edits.job_notices(read_table(spark, data_dir, "edit_notices"), read_table(spark, data_dir, "wiki_channels"))
    publish_messages(raw.select(F.lit(WIKI_IRC_TOPIC).alias("topic"), F.col("line").alias("value")), f"{out}/topics", f"{out}/dead_letter")
    return events.select("line_id", "article", "editor", "delta", "comment", "language", "now", "links")


def _crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    events = job_link_events(spark, data_dir)
    return (
        events.select("line_id", "received_at", "article", "language", F.posexplode("links").alias("pos", "link"))
        .where(crawl.is_useful())
        .select(
            "line_id",
            "received_at",
            F.col("pos").cast("int").alias("pos"),
            F.col("link").alias("u"),
            crawl.article_referrer().alias("v"),
        )
    )


def wiki_notice_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole edit-notice job: one crawl request per useful link of each monitored human article
    edit, with the citing article as referrer.

    The requests are written to the shared work area, and beside them, with their reasons, the
    notices that cannot be parsed and the responses that hold no result."""
    prepare_session(spark)
    out = work_dir(spark, "wiki_notice_crawl")
    notices = edits.job_notices(read_table(spark, data_dir, "edit_notices"), read_table(spark, data_dir, "wiki_channels"))
    edits.notice_parse_rejects(notices).write.parquet(f"{out}/notice_rejects")
    lookup_response_rejects(spark, data_dir).write.parquet(f"{out}/response_rejects")
    _crawl_requests(spark, data_dir).select("line_id", "pos", "u", "v").write.parquet(f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def removed_link_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl requests for the links that human edits took out of articles, before the pages are lost."""
    compared = _job_lookups(spark, data_dir).where("kind = 'compare'")
    paired = lookups.pair_lookups(compared, read_table(spark, data_dir, "api_responses"), mine=lookups.removed_links)
    links = paired.select("line_id", "received_at", "article", "language", F.explode("links").alias("link")).where(crawl.is_useful())
    out = work_dir(spark, "removed_link_crawl")
    links.select("line_id", "received_at", F.col("link").alias("u"), crawl.article_referrer().alias("v")).write.parquet(out)
    return spark.read.parquet(out)


def lookup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookups of the edit job that were never answered, planned once more."""
    out = work_dir(spark, "lookup_backfill")
    lookups.unanswered_lookups(_job_lookups(spark, data_dir), read_table(spark, data_dir, "api_responses")).write.parquet(out)
    return spark.read.parquet(out)


def wiki_crawl_batches(spark: SparkSession, data_dir: str, sender=None) -> DataFrame:
    """The edit job's crawl requests cut into batches of 100 in arrival order and delivered.

    The job has a single shard, so requests are numbered across the whole table with a
    range-partitioned global numbering rather than a one-partition window.
    """
    reqs = _crawl_requests(spark, data_dir)
    numbered = global_row_number(spark, reqs, ["received_at", "line_id", "pos"], "req_no")
    keyed = numbered.withColumn("job", F.lit(WIKI_LINKS_TOPIC)).withColumn("shard", F.lit("0"))
    batches = crawl.batch_numbered(keyed, ["job", "shard"], WIKI_BATCH_SIZE)
    staged = deliver_batches(spark, batches, work_dir(spark, "wiki_crawl_batches"), sender=sender)
    return staged.select("job", "shard", F.col("batch_no").cast("long"), "size", "first_no", "last_no", "body")


# DuckDB statements of the same results, over the tables registered as views.
MONITORED_EDITS_SQL = """
SELECT line_id, sender, channel, line, received_at
FROM edit_notices
WHERE sender = 'rc-pmtpa' AND channel IN (SELECT channel FROM wiki_channels)
"""

EDIT_NOTICE_REPLAY_SQL = """
SELECT line_id, channel_used, regexp_extract(channel_used, '#([^.]*)', 1) AS language, received_at
FROM (
    SELECT line_id, received_at,
           coalesce(channel, CASE WHEN contains(line, 'www.wikidata.example') THEN '#wikidata.wikipedia'
                                  ELSE '#en.wikipedia' END) AS channel_used
    FROM edit_notices
)
"""
