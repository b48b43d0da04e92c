"""Token ids of a corpus as Parquet files that can be read in part.

Each row is a document: ``doc_id``, ``shard``, ``shard_start`` (ids before it in its shard),
``n_tokens`` and the list ``ids``. Documents lie in ascending ``doc_id`` order within and across
shards. Readers of the metadata columns never touch the ids, and the page indexes that Spark
writes let a filter on ``doc_id`` read only the pages that hold those documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkharvest.llm.encoder import encoder
from linkharvest.llm.session import prepare

_FILE = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"


def _encode(tokenizer: str, end_id: int, literal: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        shard, start = TaskContext.get().partitionId(), 0
        tokens = encoder(tokenizer, literal)
        for batch in batches:
            ids = [tokens.encode(text.as_py()) + end for text in batch.column(1)]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            bounds = np.concatenate([[0], np.cumsum(counts)])
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.full(len(ids), shard, np.int32)), pa.array(start + bounds[:-1]), pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), flat),
                ],
                names=["doc_id", "shard", "shard_start", "n_tokens", "ids"],
            )
            start += int(bounds[-1])

    return run


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, encoding: str = "dictionary",
    row_group_bytes: int = 64 << 20, page_rows: int = 2_000, literal: bool = False,
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into a new ``folder``, ending each document with ``end_id``.

    ``encoding`` is ``dictionary`` (two bytes an id for vocabularies under 65,536) or ``delta``.
    With ``literal``, special tokens' markers in a text are encoded like other characters.
    A null text is empty: it has the end id alone. Null ids come first; rows that repeat an id are
    separate documents that follow each other. An existing folder is refused.
    """
    spark = docs.sparkSession
    prepare(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    writer = ordered.mapInArrow(_encode(tokenizer, end_id, literal), _FILE).write.mode("errorifexists")
    writer = writer.option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows).option("compression", "zstd")
    if encoding == "delta":
        writer = writer.option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", "false")
    writer.parquet(folder)


def shard_starts(files: DataFrame) -> DataFrame:
    """``shard, before``: the number of ids in earlier shards; one row for each shard."""
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def _checksums(batches):
    for batch in batches:
        lists = batch.column(4)
        raw = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4").view(np.uint8)
        bounds = (lists.offsets.to_numpy().astype(np.int64) * 4).tolist()
        sums = [zlib.crc32(raw[a:z]) for a, z in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())], names=["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` read from the files: each document's place in the
    whole sequence of ids, and a checksum of its ids as little-endian unsigned 32-bit integers."""
    files = spark.read.parquet(folder)
    sums = files.select("doc_id", "shard", "shard_start", "n_tokens", "ids").mapInArrow(
        _checksums, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long"
    )
    # one row for each shard: bounded by the number of partitions
    return sums.join(F.broadcast(shard_starts(files)), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"
    )
