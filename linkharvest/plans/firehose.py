"""Blog firehose jobs: raw archive, post decoding, crawl requests for new posts and counters.

Each public function takes ``(spark, data_dir)`` and reads ``firehose_lines`` from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators import counters, posts
from linkharvest.operators.crawl import batch_numbered
from linkharvest.operators.numbering import keyed_row_number
from linkharvest.operators.segments import assign_segments
from linkharvest.session import cut_lineage, prepare_session, work_dir
from linkharvest.sinks.archives import write_gzip_archive
from linkharvest.sinks.delivery import deliver_batches
from linkharvest.sources.tables import read_table

LINE_ORDER = ["capture_file", "line_no"]
BLOG_CRAWL_JOB = "blog-posts"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "firehose_lines")


def firehose_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines decoded as posts, invalid JSON flagged; invalid lines are also written to
    a quarantine table in the shared work area."""
    decoded = cut_lineage(posts.firehose_posts(_lines(spark, data_dir)), spark, "firehose_posts")
    posts.invalid_lines(decoded).write.mode("errorifexists").parquet(work_dir(spark, "firehose_quarantine"))
    return decoded.select("capture_file", "line_no", "valid", "verb", "published", "blog_url", "permalink")


def post_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity view of every valid post, all verbs."""
    return posts.post_activity(posts.firehose_posts(_lines(spark, data_dir))).drop("received_at")


def post_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl requests for posts with verb ``post`` and a permalink."""
    act = posts.post_activity(posts.firehose_posts(_lines(spark, data_dir)))
    return posts.post_crawl_requests(act).drop("received_at")


def blog_post_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per blog, UTC day and verb."""
    return posts.blog_post_rate_daily(posts.post_activity(posts.firehose_posts(_lines(spark, data_dir))))


def _outcomes(decoded: DataFrame) -> DataFrame:
    lines = decoded.select(F.lit("firehose").alias("source"), F.lit("lines").alias("metric"), F.col("received_at").alias("at"))
    invalid = decoded.where(~F.col("valid")).select(
        F.lit("firehose").alias("source"), F.lit("invalid").alias("metric"), F.col("received_at").alias("at")
    )
    return lines.unionByName(invalid)


def counter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative line and invalid-JSON counters every five minutes, idle windows included."""
    decoded = posts.firehose_posts(_lines(spark, data_dir))
    return counters.counter_series(_outcomes(decoded), "firehose", 300, ["lines", "invalid"])


def archive_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """File numbers of non-blank lines under the roll rule: 1,000,000 bytes (UTF-8 length plus
    CRLF), 3,600 seconds, and a new file at each UTC day."""
    recs = posts.non_blank_lines(_lines(spark, data_dir)).select(
        *LINE_ORDER, "received_at", (F.octet_length("line") + 2).alias("size")
    )
    seg = assign_segments(spark, recs, LINE_ORDER, "received_at", "size", 1_000_000, 3600, daily=True)
    return seg.select("capture_file", "line_no", "segment_no")


def gzip_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive non-blank lines as level-2 gzip members in files rolled above 1,000,000
    compressed bytes and at each UTC day; returns the manifest."""
    recs = posts.non_blank_lines(_lines(spark, data_dir)).select(*LINE_ORDER, "received_at", "line")
    manifest = write_gzip_archive(
        spark, recs, work_dir(spark, "gzip_line_archive"), "firehose", LINE_ORDER, "received_at", 1_000_000, True
    )
    return manifest.select("file_no", "n_records", "first_at", "last_at")


def firehose_fanout(spark: SparkSession, data_dir: str, sender=None) -> DataFrame:
    """Whole firehose job: archive every non-blank line, count lines (invalid JSON included),
    quarantine invalid JSON, and deliver crawl requests for new posts in batches."""
    out = work_dir(spark, "firehose_fanout")
    lines = _lines(spark, data_dir)
    decoded = cut_lineage(posts.firehose_posts(lines), spark, "firehose_decoded")
    write_gzip_archive(
        spark, decoded.select(*LINE_ORDER, "received_at", "line"), f"{out}/archive", "firehose", LINE_ORDER, "received_at"
    )
    counters.counter_totals(_outcomes(decoded), [("firehose", "lines"), ("firehose", "invalid")]).write.parquet(
        f"{out}/counters"
    )
    posts.invalid_lines(decoded).write.parquet(f"{out}/quarantine")
    reqs = posts.post_crawl_requests(posts.post_activity(decoded))
    keyed = reqs.withColumn("job", F.lit(BLOG_CRAWL_JOB)).withColumn("shard", F.col("capture_file"))
    # a capture file has no size bound, so its requests are numbered without a per-file task
    numbered = keyed_row_number(spark, keyed, ["job", "shard"], ["line_no"], "req_no")
    deliver_batches(spark, batch_numbered(numbered, ["job", "shard"], 500), f"{out}/delivery", sender=sender)
    return reqs.select("capture_file", "line_no", "u", "v")


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest totals: notices received, link events, firehose lines and invalid lines."""
    prepare_session(spark)
    notices = read_table(spark, data_dir, "edit_notices").select(
        F.lit("wiki-irc").alias("source"), F.lit("received").alias("metric"), F.col("received_at").alias("at")
    )
    events = read_table(spark, data_dir, "link_events").select(
        F.lit("wiki-links").alias("source"), F.lit("events").alias("metric"), F.timestamp_millis("now").alias("at")
    )
    fire = _outcomes(posts.firehose_posts(_lines(spark, data_dir)))
    expected = [("wiki-irc", "received"), ("wiki-links", "events"), ("firehose", "lines"), ("firehose", "invalid")]
    return counters.counter_totals(notices.unionByName(events).unionByName(fire), expected)
