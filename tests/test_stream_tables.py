"""Streams over tables that are folders of several files, whose rows are in no order."""

from pyspark.sql import functions as F

from linkharvest.plans import firehose, streams, tweets
from linkharvest.sources.tables import read_table


def scatter(spark, data_dir, folder, *names):
    """Writes the tables to ``folder`` as three files each, rows dealt out at random."""
    for name in names:
        table = read_table(spark, data_dir, name)
        table.repartition(3, F.hash(*[c for c in table.columns if c not in ("xml", "line", "value")])).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_pieces_land_in_order(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.range(1000).select((F.col("id") * 7 % 500).alias("at"))
        landed, seen = [], 0
        for piece in streams.landed_pieces(spark, table, ["at"], scratch + "/source", piece_rows=300):
            now = [r["at"] for r in spark.read.parquet(scratch + "/source").orderBy("at").collect()]
            landed.append(now[seen:])
            seen = len(now)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(landed) == 4 and all(landed)
    assert sum(landed, []) == sorted(list(range(500)) * 2)
    assert all(a[-1] < b[0] for a, b in zip(landed, landed[1:]))


def test_post_stream(spark, sf001, scratch):
    folder = scatter(spark, sf001, scratch, "firehose_lines")
    key = ["capture_file", "line_no", "u"]
    assert rows(streams.stream_post_fanout(spark, folder), *key) == rows(firehose.firehose_fanout(spark, sf001), *key)


def test_outage_monitor(spark, sf001, scratch):
    folder = scatter(spark, sf001, scratch, "edit_notices", "firehose_lines", "topic_messages")
    found = rows(streams.stream_outage_monitor(spark, folder), "source", "last_seen", "resumed_at", "n_before")
    assert found and found == rows(streams.stream_outage_monitor(spark, sf001), "source", "last_seen", "resumed_at", "n_before")


def test_tweet_stream(spark, sf001, scratch):
    folder = scatter(spark, sf001, scratch, "topic_messages")
    key = ["topic", "partition", "offset", "target_uri", "record_id"]
    assert rows(streams.stream_tweet_archive(spark, folder), *key) == rows(tweets.tweet_warc_archive(spark, sf001), *key)
