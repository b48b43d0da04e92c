"""Raw archives: lines as gzip members in rolling files, with a manifest.

Each record (the raw line plus CRLF) is compressed as its own gzip member at level 2, so a file
can be cut or concatenated at any member and read back by any gzip reader. Records are assigned
to files by the roll rule (:mod:`linkharvest.operators.segments`) using the compressed member
sizes, then each file is written by exactly one task: data is hash-partitioned by file number and
sorted within partitions, and a task streams its files one after another.

Readers never see a partial file (:mod:`linkharvest.sinks.files`). File names are deterministic
(prefix, UTC time of the first record, file number), so a retried task rewrites the same file.
``out_dir`` is a path or URI that every executor can write.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkharvest.sinks.files import PendingFile
from linkharvest.sinks.members import staged_members

GZIP_LEVEL = 2
MANIFEST_SCHEMA = "file_no long, file string, n_records long, n_bytes long, first_at timestamp, last_at timestamp"


def gzip_member(data: bytes, level: int = GZIP_LEVEL) -> bytes:
    """One gzip member holding ``data`` (fixed header time, so output is deterministic)."""
    return gzip.compress(data, compresslevel=level, mtime=0)


@F.pandas_udf(T.BinaryType())
def line_member_udf(line: pd.Series) -> pd.Series:
    """Each line plus CRLF as its own gzip member."""
    return line.map(lambda s: gzip_member(s.encode("utf-8") + b"\r\n"))


def _writer(out_dir: str, prefix: str):
    def write(batches):
        out, row = None, None

        def close():
            out.publish()
            return row | {"n_bytes": out.size}

        for pdf in batches:
            done = []
            for file_no, at, member in zip(pdf["file_no"], pdf["at"], pdf["member"]):
                if row is None or file_no != row["file_no"]:
                    if row is not None:
                        done.append(close())
                    name = f"{prefix}-{pd.Timestamp(at).strftime('%Y%m%d%H%M%S')}-{int(file_no):06d}.gz"
                    out = PendingFile(out_dir, name)
                    row = {"file_no": int(file_no), "file": f"{out_dir}/{name}", "n_records": 0, "first_at": at}
                out.write(member)
                row["n_records"] += 1
                row["last_at"] = at
            if done:
                yield pd.DataFrame(done)
        if row is not None:
            yield pd.DataFrame([close()])

    return write


def write_gzip_archive(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    prefix: str,
    order: list[str],
    time_col: str,
    roll_size: int = 1_000_000_000,
    roll_daily: bool = True,
    replace: bool = False,
) -> DataFrame:
    """Archive ``records`` (a ``line`` column, ordered by ``order``) and return the manifest,
    one row per file, also written as parquet to ``out_dir/_manifest``. An existing manifest is
    only rewritten with ``replace`` (a replayed micro-batch rewriting its own epoch folder)."""
    members = records.select(*dict.fromkeys([*order, time_col]), line_member_udf("line").alias("member"))
    assigned = staged_members(spark, members, order, time_col, roll_size, None, roll_daily, out_col="file_no")
    manifest = (
        assigned.repartition("file_no")
        .sortWithinPartitions("file_no", *order)
        .select("file_no", F.col(time_col).alias("at"), "member")
        .mapInPandas(_writer(out_dir, prefix), MANIFEST_SCHEMA)
    )
    manifest.write.mode("overwrite" if replace else "errorifexists").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")
