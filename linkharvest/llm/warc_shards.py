"""Deterministic WARC archives of a page table, written by many tasks.

The same pages give the same files, byte for byte, however the input is split: pages are sorted by
``page_id`` and shards cut at running totals of their bytes, however the ids are spread. Each file opens
with a warcinfo record; dates and record ids derive from the arguments and the page. Tasks write under names of their
own attempt and report them; only files that a successful task reports are renamed, and the
manifest, written last, says which files are complete.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from bisect import bisect_right

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkharvest.llm.session import prepare
from linkharvest.session import cut_lineage
from linkharvest.sinks.warc import warcinfo_member
from linkharvest.sources.warc import frame_records

MAX_SHARDS = 20_000
_FILES = "shard int, file_no int, path string, records long, bytes long"
_INDEX = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _fs(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page, url, payload: bytes, digest: str, original, copy: int, date: str) -> bytes:
    """One record as a gzip member. ``original``: the page that has the same payload, or None."""
    name = lambda *key: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key)))}>"
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {name(page, digest, copy) if copy else name(page, digest)}", f"WARC-Date: {date}",
        "WARC-Target-URI: " + "".join(c for c in url or "" if c >= " "), f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}", f"X-Page-Id: {'' if page is None else page}",
    ]
    if original is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {name(original, digest)}", f"X-Refers-To-Page: {original}",
        ]
    body = payload if original is None else b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + body
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _name(shard: int, number: int) -> str:
    return f"pages-{shard:06d}-{number:05d}.warc.gz"


def _write(folder: str, file_bytes: int, date: str):
    def run(batches):
        where, inner = _fs(folder)
        attempt, out, done, state = TaskContext.get().taskAttemptId(), None, [], {}

        def close():
            out.close()
            done.append(state["file"])

        def finished():
            rows = [pa.array([r[k] for r in done], t) for k, t in enumerate((pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))]
            return pa.RecordBatch.from_arrays(rows, names=["shard", "file_no", "path", "records", "bytes"])

        originals, written, page_before = {}, {}, object()
        for batch in batches:
            shards, pages, urls, sha, firsts = (batch.column(k).to_pylist() for k in range(5))
            for shard, page, url, digest, first, html in zip(shards, pages, urls, sha, firsts, batch.column(5)):
                if page != page_before:
                    originals, written, page_before = {}, {}, page
                if digest is not None:  # says where this page's payload was first seen; comes before the page
                    originals[digest] = first
                    continue
                payload = html.as_py().encode() if html.is_valid else b""
                own = hashlib.sha1(payload).hexdigest() if originals else None
                first = originals.get(own)
                if first == page and own not in written:
                    first = None
                copy = written[own] = written.get(own, -1) + 1
                record = _record(page, url, payload, _digest(payload), first, copy, date)
                if out is None or state["file"][0] != shard or state["file"][4] + len(record) > file_bytes:
                    number = 0
                    if out is not None:
                        close()
                        number = state["file"][1] + 1 if state["file"][0] == shard else 0
                    path = f"open/{shard:06d}-{number:05d}.{attempt}"
                    info = warcinfo_member(_name(shard, number), date)
                    out, state["file"] = where.open_output_stream(f"{inner}/{path}"), [shard, number, path, 0, len(info)]
                    out.write(info)
                out.write(record)
                state["file"][3] += 1
                state["file"][4] += len(record)
        if out is not None:
            close()
        yield finished()

    return run


def _publish(folder: str):
    def run(batches):
        where, inner = _fs(folder)
        for batch in batches:
            names = []
            for shard, number, path in zip(*(batch.column(k).to_pylist() for k in range(3))):
                names.append(_name(shard, number))
                # a task that runs again finds its files renamed already
                if where.get_file_info(f"{inner}/{path}").type.name == "File":
                    where.move(f"{inner}/{path}", f"{inner}/{names[-1]}")
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(names, pa.string()), *batch.columns[3:]], names=batch.schema.names)

    return run


def _shard_starts(slim: DataFrame, shards: int, total: int) -> list[tuple]:
    """The first page of each shard, as ``(has an id, id, tie)``: at most ``shards`` rows."""
    spark = slim.sparkSession
    order = [F.asc_nulls_first("page_id"), F.asc("tie")]
    sums = slim.groupBy("page_id", "tie").agg((F.sum("size") + 512 * F.count("*")).alias("size"))
    ordered = cut_lineage(sums.orderBy(*order).withColumn("task", F.spark_partition_id()), spark, "page_order")
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one row for each partition of the sorted table
    tasks = ordered.groupBy("task").agg(F.sum("size").alias("size")).select("task", earlier(Window.orderBy("task")).alias("before"))
    placed = ordered.join(F.broadcast(tasks), "task").select("page_id", "tie", (F.col("before") + earlier(Window.partitionBy("task").orderBy(*order))).alias("at"))
    first = placed.groupBy(F.floor(F.col("at") / F.lit(total / shards)).alias("shard")).agg(F.min(F.struct("page_id", "tie")).alias("first"))
    return sorted((r["first"]["page_id"] is not None, r["first"]["page_id"] or 0, r["first"]["tie"]) for r in first.collect())


def write_page_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, shard_bytes: int = 48 << 20, file_bytes: int = 1 << 30, date: str = "2024-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) below a new ``folder``
    and return the manifest: ``shard, file_no, path, records, bytes``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is a
    response and the others are revisits without a body. Repeated rows of that page are revisits of
    it, too. A null html is an empty payload. Pages without an id come first and are no originals.
    ``shard_bytes`` of payload make a shard (more if there would be over 20,000 of them); a file ends
    before it would exceed ``file_bytes``, unless a single record does.
    """
    spark = pages.sparkSession
    prepare(spark, scan_rows=256)  # a column vector of 4,096 pages grows to many megabytes
    html = F.coalesce("html", F.lit(""))
    # pages without an id are told apart by what they hold, since they may be many
    tie = F.when(F.col("page_id").isNull(), F.xxhash64("url", "html")).otherwise(0).cast("long").alias("tie")
    slim = pages.select("page_id", tie, F.octet_length(html).cast("long").alias("size"), F.sha1(html.cast("binary")).alias("sha"))
    slim = cut_lineage(slim, spark, "page_digests")
    total, count = slim.agg(F.sum("size"), F.count("*")).first()
    total = (total or 0) + 512 * count
    shards = max(1, min(MAX_SHARDS, -(-total // shard_bytes)))
    starts = _shard_starts(slim, shards, max(total, 1))

    @F.pandas_udf("int")
    def shard_of(known: pd.Series, page: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series([max(0, bisect_right(starts, key) - 1) for key in zip(known.tolist(), page.tolist(), tie.tolist())], dtype="int32")

    shard = shard_of(F.col("page_id").isNotNull(), F.coalesce("page_id", F.lit(0)), "tie").alias("shard")
    same = slim.where(F.col("size") >= min_revisit_bytes).groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    notes = slim.where(F.col("size") >= min_revisit_bytes).join(same, "sha")
    notes = notes.select(shard, "page_id", F.lit(None).cast("string").alias("url"), "sha", "first", F.lit(None).cast("string").alias("html"))
    rows = pages.select("page_id", "url", "html", tie).select(shard, "page_id", "url", F.lit(None).cast("string").alias("sha"), F.lit(None).cast("long").alias("first"), "html")
    rows = notes.distinct().unionByName(rows).repartitionById(shards, F.col("shard"))
    rows = rows.sortWithinPartitions("shard", "page_id", F.col("sha").isNull(), "url", F.xxhash64("html"))

    where, inner = _fs(folder)
    if where.get_file_info(inner).type.name != "NotFound":
        raise FileExistsError(folder)
    where.create_dir(f"{inner}/open")
    rows.mapInArrow(_write(folder, file_bytes, date), _FILES).write.parquet(f"{folder}/written")
    spark.read.parquet(f"{folder}/written").mapInArrow(_publish(folder), _FILES).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read(folder: str):
    def run(batches):
        where, inner = _fs(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with where.open_input_stream(f"{inner}/{path}", compression="gzip") as stream:
                    for _, headers, block, *_, reject in frame_records(io.BufferedReader(stream, 1 << 20)):
                        if reject:
                            raise ValueError(f"{path}: {reject}")
                        if headers["warc-type"] == "warcinfo":
                            continue
                        length, digest = int(headers["x-payload-length"]), headers["warc-payload-digest"].removeprefix("sha1:")
                        if headers["warc-type"] == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            length, digest = len(payload), _digest(payload)
                        number = lambda k: int(headers[k]) if headers.get(k) else None
                        rows.append((number("x-page-id"), length, digest, headers["warc-type"], number("x-refers-to-page")))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return run


def read_page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of each record in the files that
    the manifest lists. A response's length and digest are taken from its body, a revisit's from its headers."""
    files = spark.read.parquet(f"{folder}/manifest").select("path")
    return files.repartition(spark.sparkContext.defaultParallelism * 2).mapInArrow(_read(folder), _INDEX)
