"""WARC files as a table of records.

A record is a ``WARC/n.n`` line, CRLF-terminated header lines up to a blank line, exactly
``Content-Length`` payload bytes, then two CRLFs. Records are framed by length, never by
searching for the next version line, since payloads may contain one. A bad version line, a
missing length or a bad terminator ends the file with a reject; a file cut short just ends.

Two entry points share the framing:

* :func:`warc_records` turns a table of whole files (``file, data``) into records, one Arrow
  batch of files at a time;
* :func:`read_warc_dir` reads ``.warc`` / ``.warc.gz`` files from a folder: Spark lists the files
  (the ``binaryFile`` source with its content column pruned) and each task streams its files
  through ``pyarrow.fs``, so a file of any size is never held in memory whole.
"""

from __future__ import annotations

import gzip
import io
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "file string, record_no long, warc_type string, record_id string, target_uri string, warc_date string, "
    "content_type string, headers map<string,string>, payload binary, start long, length long, reject string"
)

_VERSION = re.compile(rb"^WARC/\d+\.\d+\r\n$")
_HEADER = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)\r\n$")


def frame_records(stream, headers_only: bool = False):
    """Yield ``(record_no, headers, payload, start, length, reject)`` from a binary stream.

    ``headers`` has lower-cased names. A record's bytes are the ``length`` ones from ``start`` on;
    ``length`` is null where the record isn't closed. The last item may carry a reject reason
    instead of a record. With ``headers_only`` payload bytes are skipped, not read into memory.
    """
    record_no = start = 0
    while True:
        line = stream.readline()
        if line == b"":
            return
        if not _VERSION.match(line):
            yield record_no, None, None, start, None, "bad version line"
            return
        headers: dict[str, str] = {}
        size = len(line)
        while True:
            line = stream.readline()
            size += len(line)
            if line == b"":
                return
            if line == b"\r\n":
                break
            m = _HEADER.match(line)
            if m:
                headers[m.group(1).decode("latin-1").strip().lower()] = m.group(2).decode("utf-8", "replace")
        length = headers.get("content-length")
        if length is None or not length.strip().isdigit():
            yield record_no, None, None, start, None, "missing content length"
            return
        n = int(length)
        payload = None if headers_only else stream.read(n)
        if (_skip(stream, n) if headers_only else len(payload)) < n:
            return
        term = stream.read(4)
        if term != b"\r\n\r\n":
            yield record_no, headers, payload, start, None, None
            if not b"\r\n\r\n".startswith(term):
                yield record_no, None, None, start, None, "bad record terminator"
            return
        size += n + 4
        yield record_no, headers, payload, start, size, None
        record_no, start = record_no + 1, start + size


def _skip(stream, n: int) -> int:
    done = 0
    while done < n:
        chunk = stream.read(min(1 << 20, n - done))
        if not chunk:
            break
        done += len(chunk)
    return done


_HEADERS = ["warc-type", "warc-record-id", "warc-target-uri", "warc-date", "content-type"]
_COLUMNS = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]


def record_fields(file: str, stream, headers_only: bool = False):
    """A row of :data:`RECORD_SCHEMA` for each record or reject."""
    for record_no, headers, payload, start, length, reject in frame_records(stream, headers_only):
        yield (file, record_no, *[(headers or {}).get(h) for h in _HEADERS], headers, payload, start, length, reject)


def _frame(rows) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_COLUMNS).astype({"length": "Int64"})


def _frame_table(batches):
    for pdf in batches:
        rows = []
        for file, data in zip(pdf["file"], pdf["data"]):
            rows.extend(record_fields(file, io.BytesIO(data), False))
        if rows:
            yield _frame(rows)


def warc_records(files: DataFrame) -> DataFrame:
    """Records of WARC files held whole in a table (``file, data``), plus reject rows (``reject``
    set, ``record_no`` of the fault)."""
    return files.select("file", "data").mapInPandas(_frame_table, RECORD_SCHEMA)


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    raw = filesystem.open_input_stream(inner, compression=None)
    buffered = io.BufferedReader(raw, buffer_size=1 << 20)
    if path.endswith(".gz"):
        return gzip.GzipFile(fileobj=buffered, mode="rb")
    return buffered


def _stream_files(headers_only: bool):
    def run(batches):
        for pdf in batches:
            for path in pdf["path"]:
                with _open(path) as stream:
                    rows = []
                    for row in record_fields(path.rsplit("/", 1)[-1], stream, headers_only):
                        rows.append(row)
                        if len(rows) >= 1024:
                            yield _frame(rows)
                            rows = []
                    if rows:
                        yield _frame(rows)

    return run


def read_warc_dir(spark: SparkSession, folder: str, pattern: str = "*.warc.gz", headers_only: bool = False) -> DataFrame:
    """Records of the WARC files in ``folder`` matching ``pattern`` (one task per few files)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )
    n = max(1, spark.sparkContext.defaultParallelism)
    return listing.repartition(n, "path").mapInPandas(_stream_files(headers_only), RECORD_SCHEMA)
