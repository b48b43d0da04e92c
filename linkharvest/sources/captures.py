"""Finding single captures in WARC files: an index of where each record lies.

The index is sorted by URL, so each of its Parquet files and row groups covers a narrow range of URLs.
A search for one URL skips all others by their smallest and largest value, and then reads the
record's own bytes alone.
"""

from __future__ import annotations

import io

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.sources.warc import frame_records

ORDER = ["url", "captured14", "file", "start"]


def capture_index(records: DataFrame) -> DataFrame:
    """``url, captured14, file, start, length, payload_sha1`` of each complete response or resource
    with a target, sorted by URL and time.

    ``captured14`` is the capture's time as ``yyyyMMddHHmmss`` (UTC), null if it can't be read. The
    ``length`` bytes of ``file`` from ``start`` on are one whole WARC record.
    """
    kept = records.where(F.col("warc_type").isin("response", "resource") & F.col("target_uri").isNotNull() & F.col("length").isNotNull())
    taken = F.date_format(F.col("warc_date").try_cast("timestamp"), "yyyyMMddHHmmss")
    return kept.select(
        F.col("target_uri").alias("url"), taken.alias("captured14"), "file", "start", "length", F.sha1("payload").alias("payload_sha1")
    ).orderBy(*ORDER)


def write_capture_index(records: DataFrame, index_dir: str, row_group_bytes: int = 8 << 20) -> None:
    """Stores :func:`capture_index` in a new folder, in row groups small enough to skip most of it."""
    capture_index(records).write.mode("errorifexists").option("parquet.block.size", row_group_bytes).parquet(index_dir)


def find_captures(spark: SparkSession, index_dir: str, url: str, until: str | None = None) -> DataFrame:
    """The captures of ``url``, oldest first, up to the time ``until`` (``yyyyMMddHHmmss``) if given."""
    found = spark.read.parquet(index_dir).where(F.col("url") == url)
    return (found if until is None else found.where(F.col("captured14") <= until)).orderBy(*ORDER)


def read_capture(archive_dir: str, file: str, start: int, length: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record of an uncompressed WARC file; reads nothing else of it."""
    system, folder = fs.FileSystem.from_uri(archive_dir)
    with system.open_input_file(f"{folder}/{file}") as stream:
        stream.seek(start)
        _, headers, payload, _, size, _ = next(frame_records(io.BytesIO(stream.read(length))))
    if size != length:
        raise ValueError(f"{file}: no whole record at {start}")
    return headers, payload
