"""Jobs across the three crawl-request sources: wiki links, news feeds and blog posts.

Each public function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkharvest.operators import crawl, feeds as FD, posts
from linkharvest.operators.numbering import keyed_row_number
from linkharvest.operators.topics import link_event_json
from linkharvest.plans.feeds import _links, _pairs, parsed_feeds
from linkharvest.plans.wiki import WIKI_BATCH_SIZE, _crawl_requests
from linkharvest.session import cut_lineage, prepare_session, work_dir
from linkharvest.sinks.delivery import deliver_batches, read_receipts
from linkharvest.sinks.topics import publish_messages
from linkharvest.sources.tables import read_table


def all_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawl request of the three sources with its time: ``url, at, source``."""
    prepare_session(spark)
    wiki = crawl.link_crawl_requests(read_table(spark, data_dir, "link_events")).select(
        F.col("u").alias("url"), F.timestamp_millis("now").alias("at"), F.lit("wiki").alias("source")
    )
    parsed = parsed_feeds(spark, read_table(spark, data_dir, "feed_snapshots"))
    feed = FD.new_links_positional(_links(parsed), _pairs(parsed)).select(
        "url", F.try_to_timestamp("snapshot_id", F.lit("yyyyMMddHHmmss")).alias("at"), F.lit("feed").alias("source")
    )
    blog = posts.post_crawl_requests(posts.post_activity(posts.firehose_posts(read_table(spark, data_dir, "firehose_lines")))).select(
        F.col("u").alias("url"), F.col("received_at").alias("at"), F.lit("blog").alias("source")
    )
    return wiki.unionByName(feed).unionByName(blog).where("url <> ''")


def unified_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested URL once: first request time, number of requests and the sources."""
    reqs = all_crawl_requests(spark, data_dir)
    return reqs.groupBy("url").agg(
        F.min("at").alias("first_at"),
        F.count(F.lit(1)).alias("n_requests"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )


def crawl_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per source and UTC hour over the whole span of requests, idle hours as 0."""
    reqs = all_crawl_requests(spark, data_dir).select("source", F.date_trunc("hour", "at").alias("hour"))
    counts = reqs.groupBy("source", "hour").agg(F.count(F.lit(1)).alias("n"))
    per_source = counts.groupBy("source").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    everywhere = Window.partitionBy()
    span = per_source.select("source", F.min("lo").over(everywhere).alias("lo"), F.max("hi").over(everywhere).alias("hi"))
    grid = span.select("source", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(counts, ["source", "hour"], "left").select(
        "source", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_requests")
    )


def batch_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """New feed links cut into batches of 500 per feed (job) and snapshot (shard)."""
    prepare_session(spark)
    parsed = parsed_feeds(spark, read_table(spark, data_dir, "feed_snapshots"))
    reqs = FD.new_links_positional(_links(parsed), _pairs(parsed)).select(
        F.col("feed").alias("job"), F.col("snapshot_id").alias("shard"), "pos", F.col("url").alias("u"), F.lit(None).cast("string").alias("v")
    )
    batches = crawl.batch_numbered(crawl.number_requests(reqs, ["job", "shard"], ["pos"]), ["job", "shard"], 500)
    return batches.select("job", "shard", F.col("batch_no").cast("int"), "size", "body")


def crawl_batch_receipts(spark: SparkSession, data_dir: str, sender=None) -> DataFrame:
    """Deliver the batches of all three sources and return one receipt per batch.

    Wiki links go in batches of 100, feed links in batches of 500 per snapshot and blog posts in
    batches of 500 per capture file. Without a sender the run is a dry run.
    """
    prepare_session(spark)
    wiki = _crawl_requests(spark, data_dir).select(
        F.lit("wiki-links").alias("job"), F.date_format("received_at", "yyyyMMddHH").alias("shard"),
        "received_at", "line_id", "pos", "u", "v",
    )
    # hours and capture files have no size bound, so their groups are numbered without a
    # per-group task; a feed snapshot is bounded by its document and keeps the plain window
    wiki_n = keyed_row_number(spark, wiki, ["job", "shard"], ["received_at", "line_id", "pos"], "req_no")
    parsed = parsed_feeds(spark, read_table(spark, data_dir, "feed_snapshots"))
    feed = FD.new_links_positional(_links(parsed), _pairs(parsed)).select(
        F.col("feed").alias("job"), F.col("snapshot_id").alias("shard"), "pos", F.col("url").alias("u"), F.lit(None).cast("string").alias("v")
    )
    feed_n = crawl.number_requests(feed, ["job", "shard"], ["pos"])
    blog = posts.post_crawl_requests(posts.post_activity(posts.firehose_posts(read_table(spark, data_dir, "firehose_lines")))).select(
        F.lit("blog-posts").alias("job"), F.col("capture_file").alias("shard"), "line_no", "u", "v"
    )
    blog_n = keyed_row_number(spark, blog, ["job", "shard"], ["line_no"], "req_no")
    batches = (
        crawl.batch_numbered(wiki_n, ["job", "shard"], WIKI_BATCH_SIZE)
        .unionByName(crawl.batch_numbered(feed_n, ["job", "shard"], 500))
        .unionByName(crawl.batch_numbered(blog_n, ["job", "shard"], 500))
    )
    out = work_dir(spark, "crawl_batch_receipts")
    deliver_batches(spark, batches, out, sender=sender)
    return read_receipts(spark, out)


def publish_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link-event row as a JSON message on the links topic; unsendable ones are kept in a
    dead-letter table."""
    prepare_session(spark)
    events = read_table(spark, data_dir, "link_events")
    msgs = cut_lineage(
        events.select(F.lit("wiki-links").alias("topic"), "article", "now", link_event_json(events).alias("value")),
        spark,
        "link_event_messages",
    )
    out = work_dir(spark, "publish_link_events")
    publish_messages(msgs.select("topic", "value"), f"{out}/topics", f"{out}/dead_letter")
    return msgs
