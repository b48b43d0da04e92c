"""Streams equal their batch jobs, also when stopped and restarted from the checkpoint."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F
from linkharvest.operators import posts
from linkharvest.plans.tweets import archive_tweets
from linkharvest.sources.tables import read_table
from linkharvest.streaming import jobs, outages


def land_in_chunks(df, order_col, folder, n_chunks):
    """Write ``df`` to ``folder`` as ``n_chunks`` files in ``order_col`` order, oldest first."""
    ranked = df.withColumn("_chunk", F.ntile(n_chunks).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for c in range(1, n_chunks + 1):
        ranked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_firehose_stream_equals_batch(spark, sf001, scratch):
    lines = read_table(spark, sf001, "firehose_lines")
    land_in_chunks(lines, "capture_file", scratch + "/src", 3)
    out = scratch + "/out"
    jobs.run_firehose_stream(spark, scratch + "/src", "*.parquet", out)
    got = sorted(tuple(r) for r in jobs.firehose_stream_output(spark, out).collect())
    want = sorted(
        tuple(r)
        for r in posts.post_crawl_requests(posts.post_activity(posts.firehose_posts(lines))).select("capture_file", "line_no", "u", "v").collect()
    )
    assert got == want


def test_tweet_stream_equals_batch_across_restart(spark, sf001, scratch):
    msgs = read_table(spark, sf001, "topic_messages")
    cut = msgs.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    land_in_chunks(msgs.where(F.col("timestamp") < F.lit(cut)), "timestamp", scratch + "/src", 2)
    out = scratch + "/out"
    jobs.run_tweet_stream(spark, scratch + "/src", "*.parquet", out)
    land_in_chunks(msgs.where(F.col("timestamp") >= F.lit(cut)), "timestamp", scratch + "/src", 2)
    jobs.run_tweet_stream(spark, scratch + "/src", "*.parquet", out)
    got = sorted(tuple(r) for r in jobs.tweet_stream_output(spark, out).select("topic", "partition", "offset", "record_id").collect())
    batch = archive_tweets(spark, msgs, scratch + "/batch", 1_000_000_000, 43_200)
    want = sorted(tuple(r) for r in batch.select("topic", "partition", "offset", "record_id").collect())
    assert got == want


def test_link_stream_batches_and_invalid_json(spark, scratch):
    # made-up link events for the test, with one broken message
    events = []
    for i in range(30):
        links = [f"http://s{i}.example/{j}" for j in range(9)] + ["ftp://skip.example/"]
        events.append((i * 2, json.dumps({"article": f"A{i}", "editor": "en:x", "delta": "", "comment": "", "language": "en", "now": i, "links": links})))
    events.append((7, '{"article": '))
    df = spark.createDataFrame(events, "seq long, value string")
    land_in_chunks(df, "seq", scratch + "/src", 3)
    out = scratch + "/out"
    jobs.run_link_stream(spark, scratch + "/src", "*.parquet", out, batch_size=100)
    rows = jobs.link_stream_output(spark, out).collect()
    assert len(rows) == 270
    sizes = {}
    for r in rows:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert max(sizes.values()) <= 100
    invalid = spark.read.parquet(out + "/invalid_counts").agg(F.sum("invalid")).first()[0]
    assert invalid == 1
    delivered = spark.read.parquet(out + "/delivery/*/receipts").agg(F.sum("size")).first()[0]
    assert delivered == 270
    # bodies list requests in arrival order: by message, then by position in the message
    sent = []
    for r in spark.read.parquet(out + "/delivery/*/outbox").orderBy("batch_no").collect():
        sent += [req["u"] for req in json.loads(r.body)]
    expected = [f"http://s{i}.example/{j}" for i in range(30) for j in range(9)]
    assert sent == expected


def test_counters_take_lines_of_any_age(spark, sf001, scratch):
    from linkharvest.plans.firehose import counter_series

    lines = read_table(spark, sf001, "firehose_lines")
    land_in_chunks(lines.withColumn("_mixed", F.hash("line_no", "capture_file")), "_mixed", scratch + "/src", 3)
    out = scratch + "/out"
    jobs.run_counter_stream(spark, scratch + "/src", "*.parquet", out)
    got = sorted(tuple(r) for r in jobs.counter_stream_output(spark, out).collect())
    want = sorted(tuple(r) for r in counter_series(spark, sf001).collect())
    assert got == want


def test_silences_in_any_order_of_arrival(spark, sf001, scratch):
    from linkharvest.plans.tweets import feed_stalls

    msgs = read_table(spark, sf001, "topic_messages").select(F.concat_ws("/", "topic", "partition").alias("source"), F.col("timestamp").alias("at"))
    land_in_chunks(msgs.withColumn("_mixed", F.hash("at")), "_mixed", scratch + "/src", 3)
    outages.run_outage_stream(jobs.file_stream(spark, scratch + "/src", "*.parquet", msgs.schema), scratch + "/out")
    report = outages.outage_report(spark, scratch + "/out")
    assert sorted(tuple(r)[:3] for r in report.collect()) == sorted(tuple(r) for r in feed_stalls(spark, sf001).collect())


def test_a_late_message_corrects_the_report(spark, scratch):
    at = lambda *seconds: spark.createDataFrame([("s", s) for s in seconds], "source string, s long").select("source", F.timestamp_seconds("s").alias("at"))

    def land(*seconds):
        at(*seconds).coalesce(1).write.mode("append").parquet(scratch + "/src")
        outages.run_outage_stream(jobs.file_stream(spark, scratch + "/src", "*.parquet", at(0).schema), scratch + "/out")
        seconds = [F.unix_seconds(c) for c in ("last_seen", "resumed_at")]
        return sorted(tuple(r) for r in outages.outage_report(spark, scratch + "/out").select(*seconds, "n_before").collect())

    assert land(1000, 1000, 1400, 1520, 1641) == [(1000, 1400, 2), (1520, 1641, 4)]
    assert land(1200, 900) == [(1000, 1200, 3), (1200, 1400, 4), (1520, 1641, 6)]
    assert land(1100, 1300, 1600) == [] and land(5000) == [(1641, 5000, 10)]
    changes = spark.read.parquet(scratch + "/out/changes").groupBy("epoch", "change").count().collect()
    assert {(r["epoch"], r["change"]): r["count"] for r in changes} == {
        (0, "reported"): 2, (1, "reported"): 3, (1, "withdrawn"): 2, (2, "withdrawn"): 3, (3, "reported"): 1,
    }


def test_one_baseline_a_feed_however_many_came_before(spark, scratch):
    feed = lambda *urls: "<rss><channel>" + "".join(f"<item><link>{u}</link></item>" for u in urls) + "</channel></rss>"
    for day in range(1, 4):
        rows = [("f", f"2024030{day}000000", feed(*[f"http://a.example/{k}" for k in range(day, 0, -1)]))] + [("g", "20240301000000", feed("http://g.example/"))] * (day == 1)
        read_feed_rows(spark, rows).coalesce(1).write.mode("append").parquet(scratch + "/src")
        jobs.run_feed_stream(spark, scratch + "/src", "*.parquet", scratch + "/out")
        stored = spark.read.parquet(f"{scratch}/out/baseline/epoch={day - 1}").select("feed", "snapshot_id").distinct().collect()
        assert {tuple(r) for r in stored} == {("f", f"2024030{day}000000"), ("g", "20240301000000")}
    links = sorted((r["snapshot_id"], r["url"]) for r in jobs.feed_stream_output(spark, scratch + "/out").where("feed = 'f'").collect())
    assert links == [(f"2024030{day}000000", f"http://a.example/{day}") for day in (1, 2, 3)]


def test_late_snapshot_is_kept_aside(spark, scratch):
    feed = lambda *urls: "<rss><channel>" + "".join(f"<item><link>{u}</link></item>" for u in urls) + "</channel></rss>"
    old, new = "20240301000000", "20240302000000"
    template = read_feed_rows(spark, [("f", new, feed("http://a.example/"))])
    template.coalesce(1).write.mode("append").parquet(scratch + "/src")
    jobs.run_feed_stream(spark, scratch + "/src", "*.parquet", scratch + "/out")
    read_feed_rows(spark, [("f", old, feed("http://b.example/"))]).coalesce(1).write.mode("append").parquet(scratch + "/src")
    jobs.run_feed_stream(spark, scratch + "/src", "*.parquet", scratch + "/out")
    late = spark.read.parquet(scratch + "/out/late").where("pos >= 0").collect()
    assert [(r.snapshot_id, r.url) for r in late] == [(old, "http://b.example/")]


def read_feed_rows(spark, rows):
    return spark.createDataFrame([(f, s, bytearray(x, "utf-8")) for f, s, x in rows], "feed string, snapshot_id string, xml binary")


def test_unreadable_store_is_not_taken_for_an_empty_one(spark, scratch):
    assert jobs.epochs(spark, scratch + "/none", "n long").count() == 0
    os.makedirs(scratch + "/bad/epoch=0")
    with open(scratch + "/bad/epoch=0/part-0.parquet", "wb") as f:
        f.write(b"not parquet, made up for the test")
    with pytest.raises(Exception):
        jobs.epochs(spark, scratch + "/bad", "n long").count()
