"""Every span of the capture index is one whole record; the WARC records are made up."""

import hashlib
import io
import os

from pyspark.sql import functions as F
from linkharvest.sinks.warc import warc_record_bytes
from linkharvest.sources import captures
from linkharvest.sources.warc import read_warc_dir


def record(kind, url, payload, date="2024-03-01T12:00:00Z"):
    headers = [("WARC-Type", kind), ("WARC-Date", date), ("WARC-Record-ID", "<urn:x>")]
    return warc_record_bytes(headers + ([("WARC-Target-URI", url)] if url else []), payload)


def test_one_capture_is_read_alone(spark, scratch):
    parts = [
        record("warcinfo", None, b"x"), record("response", "http://a.test/", b"old\r\n\r\nWARC/1.0\r\n"), record("request", "http://a.test/", b"-"),
        record("response", "http://a.test/", b"new", "2024-04-01T00:00:00+02:00"), record("resource", "http://b.test/", b"", "last spring"), record("response", "http://c.test/", b"cut")[:-2],
    ]
    os.mkdir(scratch + "/warcs")
    with open(scratch + "/warcs/one.warc", "wb") as f:
        f.write(b"".join(parts))
    captures.write_capture_index(read_warc_dir(spark, scratch + "/warcs", "*.warc"), scratch + "/index")
    found = captures.find_captures(spark, scratch + "/index", "http://a.test/").collect()
    assert [(r["captured14"], r["start"]) for r in found] == [("20240301120000", len(parts[0])), ("20240331220000", sum(map(len, parts[:3])))]
    assert captures.read_capture(scratch + "/warcs", *tuple(found[1])[2:5])[1] == b"new"
    assert captures.find_captures(spark, scratch + "/index", "http://a.test/", "20240315000000").count() == 1
    # a time that can't be read is null, and the record that the file's end cuts has no row
    assert [(r["url"], r["captured14"]) for r in spark.read.parquet(scratch + "/index").where(F.col("url") > "http://b").collect()] == [("http://b.test/", None)]
