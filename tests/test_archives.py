"""Archive roll rule, gzip line archives, WARC records and files: models and round trips."""

import datetime as dt
import glob
import gzip
import hashlib
import json

from linkharvest.operators.segments import assign_segments
from linkharvest.plans.tweets import archive_tweets
from linkharvest.sinks.archives import write_gzip_archive
from linkharvest.sources.warc import warc_records

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def roll_model(records, size_limit, time_limit, daily):
    """Sequential model of the roll rule: records are (time, size) in order."""
    out, seg, first_t, total, roll = [], -1, None, 0, True
    for t, size in records:
        if roll or (daily and t.date() != first_t.date()):
            seg, first_t, total, roll = seg + 1, t, 0, False
        out.append(seg)
        total += size
        if total > size_limit or (time_limit is not None and (t - first_t).total_seconds() >= time_limit):
            roll = True
    return out


def segments(spark, records, size_limit, time_limit=None, daily=False):
    rows = [(i, t, s) for i, (t, s) in enumerate(records)]
    df = spark.createDataFrame(rows, "i long, t timestamp, size long")
    out = assign_segments(spark, df, ["i"], "t", "size", size_limit, time_limit, daily)
    return [r.segment_no for r in out.orderBy("i").collect()]


def test_roll_vectors(spark):
    assert segments(spark, [(T0, 6)] * 6, 10) == [0, 0, 1, 1, 2, 2]
    assert segments(spark, [(T0, 5), (T0, 5), (T0, 1), (T0, 1)], 10) == [0, 0, 0, 1]


def test_roll_matches_model_with_days_age_and_late_rows(spark):
    import random

    rnd = random.Random(11)
    recs, t = [], T0
    for _ in range(400):
        t = t + dt.timedelta(minutes=rnd.randrange(0, 50))
        late = t - dt.timedelta(hours=6) if rnd.random() < 0.03 else t
        recs.append((late, rnd.randrange(1, 40)))
    assert segments(spark, recs, 100, 3600, True) == roll_model(recs, 100, 3600, True)


def test_gzip_archive_round_trip(spark, scratch):
    lines = [("c1", i, T0 + dt.timedelta(hours=i * 5), f'{{"n": {i}}}') for i in range(12)]
    df = spark.createDataFrame(lines, "capture_file string, line_no long, received_at timestamp, line string")
    manifest = write_gzip_archive(spark, df, scratch + "/arch", "fh", ["capture_file", "line_no"], "received_at", 60, True)
    files = sorted(glob.glob(scratch + "/arch/*.gz"))
    assert not glob.glob(scratch + "/arch/*.open")
    assert len(files) == manifest.count()
    back = b"".join(gzip.open(f).read() for f in sorted(files, key=lambda p: p.rsplit("-", 1)[-1]))
    assert back == b"".join(line.encode() + b"\r\n" for *_, line in lines)


def envelope(tweet: str) -> bytes:
    return f"Source: s\r\nDate: d\r\n\r\n{tweet}\r\n".encode()


MSG = "topic string, partition int, offset long, value binary, timestamp timestamp"
TWEET = '{"data":{"id":"42","created_at":"2024-01-01T00:00:00.000Z"},"includes":{"users":[{"username":"sam"}]}}'


def test_warc_framing_faults(spark):
    good = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    files = [
        ("ok", good + good),
        ("badterm", good + good.replace(b"abc\r\n\r\n", b"abc\r\nX\r\n")),
        ("badversion", good + b"HTTP/1.1 200\r\n"),
        ("nolength", b"WARC/1.0\r\nwarc-type: x\r\n\r\n"),
        ("short", good + good[:30]),
    ]
    df = warc_records(spark.createDataFrame(files, "file string, data binary"))
    got = {}
    for r in df.collect():
        got.setdefault(r.file, []).append(r.reject or r.warc_type)
    assert got == {
        "ok": ["response", "response"],
        "badterm": ["response", "response", "bad record terminator"],
        "badversion": ["response", "bad version line"],
        "nolength": ["missing content length"],
        "short": ["response"],
    }


def test_archives_at_a_uri(spark, scratch):
    lines = [("c1", i, T0 + dt.timedelta(minutes=i), f"line {i}") for i in range(5)]
    df = spark.createDataFrame(lines, "capture_file string, line_no long, received_at timestamp, line string")
    manifest = write_gzip_archive(spark, df, f"file://{scratch}/a", "fh", ["capture_file", "line_no"], "received_at").collect()
    [path] = glob.glob(scratch + "/a/*.gz")
    assert not glob.glob(scratch + "/a/*.open")
    with open(path, "rb") as f:
        data = f.read()
    assert gzip.decompress(data) == b"".join(f"line {i}\r\n".encode() for i in range(5))
    assert [(r.file, r.n_records, r.n_bytes) for r in manifest] == [("file://" + path, 5, len(data))]


def test_archiver_resumes_from_its_stored_offsets(spark, scratch):
    # made-up tweets
    tweet = lambda i: json.dumps({"data": {"id": str(i), "created_at": "2024-03-01T00:00:00.000Z", "author_id": "7"}, "includes": {"users": [{"id": "7", "username": "someone"}]}}) + "\r\n"
    rows = [("t", p, i, bytearray(tweet(i), "utf-8"), T0 + dt.timedelta(seconds=i)) for p in (0, 1) for i in range(4)]
    rows += [("t", 0, i, bytearray(tweet(i), "utf-8"), T0 + dt.timedelta(seconds=i)) for i in (4, 5)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, timestamp timestamp")
    first = archive_tweets(spark, df.where("offset < 4"), scratch + "/1", 10**9, 43_200)
    assert first.count() == 8
    second = archive_tweets(spark, df, scratch + "/2", 10**9, 43_200, spark.read.parquet(scratch + "/1/_offsets"))
    assert sorted((r.partition, r.offset) for r in second.collect()) == [(0, 4), (0, 5)]
    stored = spark.read.parquet(scratch + "/2/_offsets").collect()
    assert sorted((r.partition, r.next_offset) for r in stored) == [(0, 6), (1, 4)]
