"""Streaming forms of the feed, firehose and tweet jobs, run once over a data folder.

Each public function takes ``(spark, data_dir)``, streams its table from ``data_dir`` with an
``availableNow`` trigger into a fresh work folder, and returns everything the stream emitted.
Running the same stream again on the same work folder resumes from its checkpoint.

A table may be one file or many, whose rows are in no order. Streams that need an order therefore read
pieces of the table that land one after another, each as one micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators.edits import ANNOUNCER
from linkharvest.session import cut_lineage, prepare_session, work_dir
from linkharvest.sources.tables import read_table
from linkharvest.streaming import jobs, link_pairs, outages

#: more files than a piece has, so that one micro-batch takes them all
ALL_FILES = 1_000_000


def landed_pieces(spark: SparkSession, table: DataFrame, order: list[str], folder: str, piece_rows: int = 300_000) -> Iterator[int]:
    """Lands ``table`` in ``folder`` in ``order``, in pieces of about ``piece_rows`` rows; yields each
    piece's number once it is there. Rows equal in ``order`` stay together."""
    ordered = cut_lineage(table.orderBy(*order).withColumn("_part", F.spark_partition_id()), spark, "stream_source")
    rows, last = ordered.agg(F.count("*"), F.coalesce(F.max("_part"), F.lit(0))).first()
    pieces = min(last, rows // piece_rows) + 1
    for piece in range(pieces):
        in_piece = F.floor(F.col("_part") * pieces / (last + 1)) == piece
        ordered.where(in_piece).drop("_part").write.mode("append").parquet(folder)
        yield piece


def stream_feed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots as a stream, each diffed against its feed's stored baseline."""
    prepare_session(spark)
    out = work_dir(spark, "stream_feed_requests")
    for _ in landed_pieces(spark, read_table(spark, data_dir, "feed_snapshots"), ["snapshot_id"], f"{out}/source"):
        jobs.run_feed_stream(spark, f"{out}/source", "*.parquet", out, files_per_trigger=ALL_FILES)
    return jobs.feed_stream_output(spark, out).select("feed", "snapshot_id", "pos", "url")


def stream_post_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firehose lines as a stream: archived, parsed and new posts submitted per micro-batch."""
    prepare_session(spark)
    out = work_dir(spark, "stream_post_fanout")
    for _ in landed_pieces(spark, read_table(spark, data_dir, "firehose_lines"), ["capture_file", "line_no"], f"{out}/source"):
        jobs.run_firehose_stream(spark, f"{out}/source", "*.parquet", out, files_per_trigger=ALL_FILES)
    return jobs.firehose_stream_output(spark, out)


def stream_tweet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic deliveries as a stream, archived to WARC files with replays skipped."""
    prepare_session(spark)
    out = work_dir(spark, "stream_tweet_archive")
    for _ in landed_pieces(spark, read_table(spark, data_dir, "topic_messages"), ["timestamp", "offset"], f"{out}/source"):
        jobs.run_tweet_stream(spark, f"{out}/source", "*.parquet", out, files_per_trigger=ALL_FILES)
    return jobs.tweet_stream_output(spark, out).select("topic", "partition", "offset", "target_uri", "record_id")


def stream_wiki_links(spark: SparkSession, data_dir: str, parts: int = 3) -> DataFrame:
    """Notices and API responses as two streams, paired as they come; a notice waits a day.

    The tables land in ``parts`` pieces in order of their times, and the job is stopped and started
    again for each piece."""
    prepare_session(spark)
    out = work_dir(spark, "stream_wiki_links")
    tables = {"notices": (read_table(spark, data_dir, "edit_notices"), "received_at"), "responses": (read_table(spark, data_dir, "api_responses"), "fetched_at")}
    first, last = tables["notices"][0].agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    for part in range(parts):
        for name, (table, time) in tables.items():
            piece = F.floor((F.unix_micros(time) - (first or 0)) * parts / ((last or 0) - (first or 0) + 1))
            table.where(F.least(F.greatest(piece, F.lit(0)), F.lit(parts - 1)) == part).write.mode("append").parquet(f"{out}/{name}")
        link_pairs.run_link_event_stream(spark, f"{out}/notices", f"{out}/responses", read_table(spark, data_dir, "wiki_channels"), f"{out}/job")
    return link_pairs.link_events_so_far(spark, f"{out}/job")


def stream_outage_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than two minutes in the notices, the blog firehose and the tweet topic."""
    prepare_session(spark)
    # as a pattern, the path may be that of a file or of a folder
    table = lambda name: jobs.file_stream(spark, f"{data_dir}/{{{name}.parquet}}", "*", read_table(spark, data_dir, name).schema, ALL_FILES)
    messages = (
        table("edit_notices").where(F.col("sender") == ANNOUNCER).select(F.lit("wiki").alias("source"), F.col("received_at").alias("at"))
        .unionByName(table("firehose_lines").select(F.lit("blogs").alias("source"), F.col("received_at").alias("at")))
        .unionByName(table("topic_messages").select(F.lit("tweets").alias("source"), F.col("timestamp").alias("at")))
    )
    out = work_dir(spark, "stream_outage_monitor")
    outages.run_outage_stream(messages, out)
    return outages.outage_report(spark, out)
