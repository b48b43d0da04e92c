"""Blog firehose lines: keep-alive filtering, JSON decoding and the activity view.

Each captured line is one JSON activity (``verb``, ``published``, ``target.url``,
``object.permalinkUrl``) or a keep-alive blank. Lines are decoded once into a ``VARIANT``
(``try_parse_json``), which keeps the JSON type of every field, so a field that is present but
not a string reads as null rather than as its JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions.text import json_object, string_field, trim_space


def non_blank_lines(firehose_lines: DataFrame) -> DataFrame:
    """Lines that are not empty after trimming white space (keep-alives removed)."""
    return firehose_lines.where(trim_space("line") != F.lit(""))


def firehose_posts(firehose_lines: DataFrame) -> DataFrame:
    """One row per non-blank line: ``valid`` when it is a JSON object, and its string fields."""
    lines = non_blank_lines(firehose_lines).withColumn("_v", json_object(F.col("line")))
    valid, v = F.col("_v").isNotNull(), F.col("_v")
    return lines.select(
        "capture_file",
        "line_no",
        "received_at",
        "line",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        string_field(v, "$.verb").alias("verb"),
        string_field(v, "$.published").alias("published"),
        string_field(v, "$.target.url").alias("blog_url"),
        string_field(v, "$.object.permalinkUrl").alias("permalink"),
    )


def invalid_lines(posts: DataFrame) -> DataFrame:
    """Quarantine: non-blank lines that are not JSON objects, with their raw text."""
    return posts.where(~F.col("valid")).select(
        "capture_file", "line_no", F.col("line").alias("raw"), F.lit("not a JSON object").alias("reason")
    )


def post_activity(posts: DataFrame) -> DataFrame:
    """Activity view of valid posts: ``published, verb, blog_url, post_url``."""
    return posts.where("valid").select(
        "capture_file", "line_no", "received_at", "published", "verb", "blog_url", F.col("permalink").alias("post_url")
    )


def post_crawl_requests(activity: DataFrame) -> DataFrame:
    """Crawl requests for new posts: verb exactly ``post`` and a non-null permalink."""
    return activity.where((F.col("verb") == "post") & F.col("post_url").isNotNull()).select(
        "capture_file", "line_no", "received_at", F.col("post_url").alias("u"), F.lit(None).cast("string").alias("v")
    )


def blog_post_rate_daily(activity: DataFrame) -> DataFrame:
    """Per blog, UTC day and verb: lines and distinct post URLs."""
    per_post = (
        activity.where(F.col("blog_url").isNotNull())
        .groupBy("blog_url", F.to_date("received_at").alias("day"), "verb", "post_url")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # counted per post first, so a blog with a large share of the lines is spread over tasks
    return per_post.groupBy("blog_url", "day", "verb").agg(
        F.sum("_n").cast("bigint").alias("n_lines"), F.count("post_url").alias("n_posts")
    )
