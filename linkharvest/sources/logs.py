"""Readers for saved logs and live topics.

* :func:`scan_link_log` reads gzipped (or plain) JSON-lines link-event logs across snapshot
  folders with a fixed schema; the JSON reader handles multi-member gzip natively.
* :func:`scan_edit_log` replays saved edit-notice text: one notice per line, with the channel
  inferred from the text since the capture did not keep it.
* :func:`read_topic` reads a Kafka topic from its earliest offset or from given per-partition
  starting offsets (Spark's Kafka source; the connector must be on the classpath).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators.edits import channel_used

LINK_EVENT_SCHEMA = (
    "article string, editor string, delta string, comment string, language string, now long, links array<string>"
)


def scan_link_log(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """Link events from JSON-lines files matching ``pattern`` (for example ``logs/*/wiki-links*.gz``)
    or several such patterns."""
    return spark.read.schema(LINK_EVENT_SCHEMA).json(pattern)


def scan_edit_log(spark: SparkSession, pattern: str) -> DataFrame:
    """Saved notice lines as ``line_id, sender, channel, line, received_at``.

    ``line_id`` is the file name and the line's position in the read; ``received_at`` is the
    file's modification time; the channel is wikidata when the line names the wikidata host and
    the English encyclopedia otherwise.
    """
    raw = spark.read.text(pattern).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("_pos"),
        F.lit(None).cast("string").alias("_no_channel"),
    )
    return raw.where(F.col("line") != "").select(
        F.concat_ws(":", "_file", F.col("_pos").cast("string")).alias("line_id"),
        F.lit("rc-pmtpa").alias("sender"),
        channel_used("_no_channel", "line").alias("channel"),
        "line",
        "received_at",
    )


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, start_offsets: dict[int, int] | None = None
) -> DataFrame:
    """Messages of ``topic`` (``topic, partition, offset, value, timestamp``); partitions absent
    from ``start_offsets`` are read from the earliest offset."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    if start_offsets:
        offsets = {topic: {str(p): int(o) for p, o in start_offsets.items()}}
        reader = reader.option("startingOffsets", json.dumps(offsets))
    else:
        reader = reader.option("startingOffsets", "earliest")
    return reader.load().select("topic", "partition", "offset", "value", "timestamp")
