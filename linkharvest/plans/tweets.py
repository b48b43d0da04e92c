"""Tweet topic jobs: payload decoding, WARC archiving with replay skipping, topic audits.

Each public function takes ``(spark, data_dir)`` and reads ``topic_messages`` from ``data_dir``:
``topic, partition, offset, value (binary), timestamp`` with one row per delivery.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators import tweets as TW
from linkharvest.operators.crawl import batch_numbered
from linkharvest.operators.numbering import keyed_row_number
from linkharvest.operators.ordered import gaps_longer_than
from linkharvest.session import cut_lineage, prepare_session, work_dir
from linkharvest.sinks.delivery import deliver_batches
from linkharvest.sinks.versions import new_version
from linkharvest.sinks.warc import write_warc
from linkharvest.sources.tables import read_table
from linkharvest.sources.warc import read_warc_dir

TWEET_LINK_BATCH = 100
ARCHIVE_SOURCE = r"^(.+)/([0-9]+)/([0-9]+)$"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "topic_messages")


def tweet_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery with its decoded tweet fields."""
    return TW.tweet_payloads(_messages(spark, data_dir)).select(
        "partition", "offset", "timestamp", "ok", "tweet_id", "created_at", "author_id", "first_username", "n_users"
    )


def tweet_warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """A WARC resource record per decodable delivery (replays repeat); rejects are written to the
    shared work area with their reason."""
    payloads = cut_lineage(TW.tweet_payloads(_messages(spark, data_dir)), spark, "tweet_payloads")
    TW.tweet_rejects(payloads).write.parquet(work_dir(spark, "tweet_rejects"))
    recs = TW.with_digest(TW.tweet_warc_records(payloads))
    return recs.select(
        "partition", "offset", "warc_type", "target_uri", "warc_date", "record_id", "archive_source", "payload_length", "payload_sha1"
    )


def drop_replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries above their partition's high-water mark of earlier deliveries; the marks are
    checkpointed as one row per partition."""
    kept = cut_lineage(TW.drop_replayed(_messages(spark, data_dir).drop("value")), spark, "drop_replayed")
    kept.groupBy("topic", "partition").agg(F.max("offset").alias("high_water")).write.parquet(
        work_dir(spark, "high_water_marks")
    )
    return kept.select("topic", "partition", "offset", "timestamp")


def archive_tweets(
    spark: SparkSession, messages: DataFrame, out_dir: str, size_limit: int, time_limit: float, resume_from: DataFrame | None = None
) -> DataFrame:
    """The archiving job over a table of deliveries: decode, build records, reject undecodable
    messages, skip replays (offsets at or below the partition's archived high-water mark),
    write rolling WARC files with a manifest and checkpoint the next offset per partition.
    Returns the archived records with payload digests.

    ``resume_from`` takes the next offsets of an earlier run, as stored in its ``_offsets`` or given by
    :func:`recover_offsets`; what that run archived is then left out."""
    if resume_from is not None:
        messages = TW.scan_topic(messages, resume_from.withColumnRenamed("next_offset", "start"))
    payloads = cut_lineage(TW.tweet_payloads(messages), spark, "archive_payloads")
    TW.tweet_rejects(payloads).write.mode("errorifexists").parquet(f"{out_dir}/_rejects")
    records = TW.drop_replayed(TW.tweet_warc_records(payloads))
    records = cut_lineage(records.withColumn("_key", F.concat_ws("/", "topic", F.col("partition").cast("string"))), spark, "archive_records")
    write_warc(
        spark, records, f"{out_dir}/warc", "_key", ["timestamp", "offset"], "offset", "timestamp", size_limit, time_limit
    )
    reached = records.select("topic", "partition", (F.col("offset") + 1).alias("next_offset"))
    if resume_from is not None:  # partitions without new messages keep their place
        reached = reached.unionByName(resume_from.select("topic", "partition", "next_offset"))
    reached.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")).write.mode("errorifexists").parquet(
        f"{out_dir}/_offsets"
    )
    return TW.with_digest(records).drop("_key")


def continue_archive(spark: SparkSession, messages: DataFrame, archive_dir: str, size_limit: int = 1_000_000_000, time_limit: float = 43_200) -> DataFrame:
    """Adds to an archive what ``messages`` hold beyond it, as :func:`archive_tweets` would.

    All that is known of earlier runs are the WARC files below ``archive_dir``. They stay as they are;
    each run writes into a folder of its own. Without earlier files it starts at the beginning.
    """
    system, inner = fs.FileSystem.from_uri(archive_dir)
    begun = system.get_file_info(inner).type != fs.FileType.NotFound
    done = cut_lineage(recover_offsets(spark, archive_dir), spark, "archived_offsets") if begun else None
    return archive_tweets(spark, messages, new_version(archive_dir), size_limit, time_limit, done)


def tweet_warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole tweet archiving job over the topic table (files roll above 10^9 compressed bytes or
    after 43,200 seconds)."""
    out = archive_tweets(spark, _messages(spark, data_dir), work_dir(spark, "tweet_warc_archive"), 1_000_000_000, 43_200)
    return out.select(
        "topic", "partition", "offset", "target_uri", "warc_date", "record_id", "payload_length", "payload_sha1"
    )


def tweet_warc_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deliveries' records written to gzip WARC files per partition, rolled above 100 MB
    compressed or 3,600 seconds after opening; one row per file."""
    firsts = TW.first_deliveries(_messages(spark, data_dir))
    records = TW.tweet_warc_records(TW.tweet_payloads(firsts))
    records = records.withColumn("_key", F.col("partition").cast("string"))
    manifest = write_warc(
        spark, records, work_dir(spark, "tweet_warc_files"), "_key", ["offset"], "offset", "timestamp", 100_000_000, 3600
    )
    return manifest.select(
        F.col("key").cast("int").alias("partition"),
        F.col("first_order").alias("first_offset"),
        F.col("last_order").alias("last_offset"),
        "n_records",
    )


def resume_offsets(records: DataFrame) -> DataFrame:
    """Next offset per topic partition from archived records' ``Archive-Source`` headers
    (``topic/partition/offset``; records without it are ignored)."""
    src = F.col("headers")["archive-source"]
    parsed = records.where(src.rlike(ARCHIVE_SOURCE)).select(
        F.regexp_extract(src, ARCHIVE_SOURCE, 1).alias("topic"),
        F.regexp_extract(src, ARCHIVE_SOURCE, 2).try_cast("int").alias("partition"),
        F.regexp_extract(src, ARCHIVE_SOURCE, 3).try_cast("long").alias("offset"),
    )
    return (
        parsed.groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("next_offset"))
        .orderBy("topic", "partition")
    )


def recover_offsets(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read positions to resume from, recovered from all published WARC files under
    ``warc_dir`` (files still named ``.open`` are not published and are skipped)."""
    return resume_offsets(read_warc_dir(spark, warc_dir, "*.warc.gz", headers_only=True))


def daily_topic_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text log per topic and UTC day of deliveries (values as received, one per line)."""
    msgs = _messages(spark, data_dir).withColumn("day", F.to_date("timestamp"))
    out = work_dir(spark, "daily_topic_logs")
    msgs.select("topic", "day", F.col("value").cast("string").alias("value")).write.partitionBy("topic", "day").text(out)
    return msgs.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.length("value")).cast("bigint").alias("bytes")
    )


def topic_replay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: deliveries, messages, redeliveries, offset range and gaps."""
    return TW.topic_replay_stats(_messages(spark, data_dir).drop("value"))


def tweet_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per author and UTC day, each message counted once at its first delivery."""
    firsts = TW.first_deliveries(_messages(spark, data_dir))
    return TW.tweet_author_activity(TW.tweet_payloads(firsts))


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than 120 seconds in each topic partition's deliveries."""
    msgs = _messages(spark, data_dir).select(
        F.concat_ws("/", "topic", F.col("partition").cast("string")).alias("source"), "timestamp"
    )
    return gaps_longer_than(msgs, ["source"], "timestamp", 120)


def tweet_link_crawl_requests(spark: SparkSession, data_dir: str, sender=None) -> DataFrame:
    """Crawl requests for the links shared in tweets, delivered in batches of 100 per topic partition;
    undecodable messages are written with their reason."""
    out = work_dir(spark, "tweet_link_crawl")
    payloads = cut_lineage(TW.tweet_payloads(TW.first_deliveries(_messages(spark, data_dir))), spark, "tweet_link_payloads")
    TW.tweet_rejects(payloads.where("not ok")).write.parquet(f"{out}/rejects")
    numbered = keyed_row_number(spark, TW.shared_links(payloads), ["topic", "partition"], ["offset", "pos"], "req_no")
    numbered = cut_lineage(numbered, spark, "tweet_link_requests")
    keyed = numbered.select(F.lit("tweet-links").alias("job"), F.concat_ws("/", "topic", "partition").alias("shard"), "req_no", "u", "v")
    deliver_batches(spark, batch_numbered(keyed, ["job", "shard"], TWEET_LINK_BATCH), f"{out}/delivery", sender=sender)
    return numbered.withColumn("batch_no", F.floor(F.col("req_no") / TWEET_LINK_BATCH)).drop("req_no")


# DuckDB statements of the same results, over the table registered as a view named topic_messages.
TOPIC_REPLAY_STATS_SQL = """
SELECT topic, partition, count(*)::BIGINT AS n_deliveries, count(DISTINCT "offset")::BIGINT AS n_messages,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS n_redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS n_missing
FROM topic_messages
GROUP BY topic, partition
"""

DAILY_TOPIC_LOGS_SQL = """
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*)::BIGINT AS lines,
       sum(octet_length(value))::BIGINT AS bytes
FROM topic_messages
GROUP BY ALL
"""

DROP_REPLAYED_SQL = """
SELECT topic, partition, "offset", "timestamp" FROM (
    SELECT topic, partition, "offset", "timestamp",
           max("offset") OVER (PARTITION BY topic, partition ORDER BY "timestamp", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM topic_messages
) WHERE high_water IS NULL OR "offset" > high_water
"""

FEED_STALLS_SQL = """
SELECT source, ts AS last_seen, next_ts AS resumed_at FROM (
    SELECT source, ts, lead(ts) OVER (PARTITION BY source ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT topic || '/' || partition AS source, "timestamp" AS ts FROM topic_messages)
) WHERE next_ts IS NOT NULL AND epoch_us(next_ts) - epoch_us(ts) > 120000000
"""
