"""Writing WARC/1.0 files: one gzip member per record, each file opening with a warcinfo record.

Records are serialised and compressed once, in an Arrow-batched pandas UDF, and the compressed
member travels with its row. Files are assigned by the roll rule per key (a topic partition, so
files never mix partitions), then each file is written by one task and appears when complete
(:mod:`linkharvest.sinks.files`). File names carry the batch id, the key and the file number, so
parallel writers never collide and a retried task rewrites the same file. ``out_dir`` is a path or
URI that every executor can write.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkharvest.functions.text import sha1_urn
from linkharvest.sinks.files import PendingFile
from linkharvest.sinks.members import staged_members

# Body of the warcinfo record that opens every file.
WARCINFO_FIELDS = (
    "format: WARC File Format 1.0\r\n"
    "conformsTo: http://bibnum.bnf.fr/WARC/WARC_ISO_28500_version1_latestdraft.pdf"
)
MANIFEST_SCHEMA = (
    "file string, key string, segment_no long, n_records long, n_bytes long, first_order long, last_order long, "
    "first_at timestamp, last_at timestamp"
)


def warc_record_bytes(headers: list[tuple[str, str]], payload: bytes) -> bytes:
    """A serialised WARC/1.0 record with a ``Content-Length`` header."""
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + f"Content-Length: {len(payload)}\r\n\r\n"
    return head.encode("utf-8") + payload + b"\r\n\r\n"


def warcinfo_member(filename: str, warc_date: str) -> bytes:
    """The gzip member of a file's opening warcinfo record."""
    body = WARCINFO_FIELDS.encode("utf-8")
    headers = [
        ("WARC-Type", "warcinfo"),
        ("Content-Type", "application/warc-fields"),
        ("WARC-Record-ID", sha1_urn(body + warc_date.encode("ascii"))),
        ("WARC-Date", warc_date),
        ("WARC-Filename", filename),
    ]
    return gzip.compress(warc_record_bytes(headers, body + b"\r\n"), compresslevel=6, mtime=0)


@F.pandas_udf(T.BinaryType())
def resource_member_udf(
    record_id: pd.Series, target_uri: pd.Series, warc_date: pd.Series, source: pd.Series, payload: pd.Series
) -> pd.Series:
    """Gzip member of a ``resource`` record with an ``Archive-Source`` header."""
    out = []
    for rid, uri, date, src, body in zip(record_id, target_uri, warc_date, source, payload):
        headers = [
            ("WARC-Type", "resource"),
            ("Content-Type", "application/json"),
            ("WARC-Record-ID", rid),
            ("WARC-Target-URI", uri),
            ("WARC-Date", date),
            ("Archive-Source", src),
        ]
        out.append(gzip.compress(warc_record_bytes(headers, bytes(body)), compresslevel=6, mtime=0))
    return pd.Series(out)


def _writer(out_dir: str, prefix: str, batch_id: str):
    def write(batches):
        out, row = None, None

        def close():
            out.publish()
            return row | {"n_bytes": out.size}

        for pdf in batches:
            done = []
            for key, seg, order, at, member in zip(pdf["key"], pdf["segment_no"], pdf["ord"], pdf["at"], pdf["member"]):
                if row is None or (key, seg) != (row["key"], row["segment_no"]):
                    if row is not None:
                        done.append(close())
                    stamp = pd.Timestamp(at).strftime("%Y%m%d%H%M%S")
                    safe_key = "".join(c if c.isalnum() or c in "-_." else "_" for c in str(key))
                    name = f"{prefix}-{stamp}-{batch_id}-{safe_key}-{int(seg):05d}.warc.gz"
                    out = PendingFile(out_dir, name)
                    out.write(warcinfo_member(name, pd.Timestamp(at).strftime("%Y-%m-%dT%H:%M:%SZ")))
                    row = {"file": name, "key": key, "segment_no": int(seg), "n_records": 0, "first_order": int(order), "first_at": at}
                out.write(member)
                row["n_records"] += 1
                row["last_order"] = int(order)
                row["last_at"] = at
            if done:
                yield pd.DataFrame(done)
        if row is not None:
            yield pd.DataFrame([close()])

    return write


def write_warc(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    key: str,
    order: list[str],
    offset_col: str,
    time_col: str,
    size_limit: int = 1_000_000_000,
    time_limit: float | None = 43_200,
    prefix: str = "tweets",
    batch_id: str = "0",
    replace: bool = False,
) -> DataFrame:
    """Write tweet WARC records (``record_id, target_uri, warc_date, archive_source, payload``)
    into rolling files per ``key``; returns the manifest, also stored at ``out_dir/_manifest``.
    An existing manifest is only rewritten with ``replace`` (a replayed micro-batch)."""
    columns = dict.fromkeys([key, *order, offset_col, time_col])
    members = records.select(
        *columns, resource_member_udf("record_id", "target_uri", "warc_date", "archive_source", "payload").alias("member")
    )
    assigned = staged_members(spark, members, order, time_col, size_limit, time_limit, False, keys=[key])
    manifest = (
        assigned.select(
            F.col(key).cast("string").alias("key"),
            "segment_no",
            *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
            F.col(offset_col).alias("ord"),
            F.col(time_col).alias("at"),
            "member",
        )
        .repartition("key", "segment_no")
        .sortWithinPartitions("key", "segment_no", *[f"_o{i}" for i in range(len(order))])
        .select("key", "segment_no", "ord", "at", "member")
        .mapInPandas(_writer(out_dir, prefix, batch_id), MANIFEST_SCHEMA)
    )
    manifest.write.mode("overwrite" if replace else "errorifexists").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")
