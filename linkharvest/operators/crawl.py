"""Crawl requests: classifying links, building ``{u, v}`` requests and cutting them into batches.

A crawl request is a URL ``u`` and an optional referrer ``v``. Requests are delivered to a named
crawl job in batches; batch numbers are assigned per ``(job, shard)`` in request order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.functions.text import url_quote_plain

# A link to the web archive's own pages: its host, perhaps below a label of one character.
ARCHIVE_HOST = "archive.example"
ARCHIVE_SELF_LINK = rf"^https?://(?:[^.:/][.])?\Q{ARCHIVE_HOST}\E/"
ARTICLE_URL = "http://{language}.wikipedia.org/wiki/"


def is_useful(link: str = "link"):
    """An http(s) link (lower-case scheme) that is not a link into the web archive itself."""
    c = F.col(link)
    return (c.startswith("http://") | c.startswith("https://")) & ~c.rlike(ARCHIVE_SELF_LINK)


def classify_links(link_events: DataFrame) -> DataFrame:
    """One row per links element of every event row: ``article, now, pos, link, useful``."""
    return link_events.select(
        "article",
        "now",
        "language",
        F.posexplode("links").alias("pos", "link"),
    ).select("article", "now", "language", F.col("pos").cast("int"), "link", F.coalesce(is_useful(), F.lit(False)).alias("useful"))


def article_referrer(language: str = "language", article: str = "article"):
    """The citing article's URL; null when language or article is null."""
    head, tail = ARTICLE_URL.split("{language}")
    return F.concat(F.lit(head), F.col(language), F.lit(tail), url_quote_plain(F.col(article)))


def link_crawl_requests(link_events: DataFrame) -> DataFrame:
    """Useful links as crawl requests: ``article, now, pos, u, v``; no deduplication."""
    return (
        classify_links(link_events)
        .where("useful")
        .select("article", "now", "pos", F.col("link").alias("u"), article_referrer().alias("v"))
    )


def crawl_counters(classified: DataFrame, batch_size: int = 100) -> DataFrame:
    """Scheduler totals: useful links fetched, others discarded, requests scheduled.

    Every useful link is scheduled, the last short batch included, so ``scheduled`` equals
    ``fetched``.
    """
    return classified.agg(
        F.count_if(F.col("useful")).alias("fetched"),
        F.count_if(~F.col("useful")).alias("discarded"),
        F.count_if(F.col("useful")).alias("scheduled"),
    )


def request_body(u: str = "u", v: str = "v"):
    """One request as a JSON object ``{"u": ..., "v": ...}``, ``v`` written as null when absent."""
    return F.to_json(F.struct(F.col(u).alias("u"), F.col(v).alias("v")), {"ignoreNullFields": "false"})


def number_requests(requests: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Adds ``req_no``, numbering requests from 0 within ``keys`` in ``order``.

    For keys whose groups stay small (one feed snapshot, one micro-batch). Groups without a size
    bound (an hour, a capture file) are numbered with
    :func:`linkharvest.operators.numbering.keyed_row_number`, and a job with a single shard with
    :func:`linkharvest.operators.numbering.global_row_number`.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return requests.withColumn("req_no", F.row_number().over(w) - 1)


def batch_numbered(numbered: DataFrame, keys: list[str], n: int) -> DataFrame:
    """One row per batch of ``n`` consecutive request numbers: ``size, first_no, last_no, body``.

    ``body`` is a JSON array of ``{u, v}`` objects in request order. The batch's requests are
    gathered into one array, which holds at most ``n`` entries.
    """
    rows = numbered.select(
        *keys,
        (F.col("req_no") / F.lit(n)).cast("long").alias("batch_no"),
        "req_no",
        request_body().alias("_obj"),
    )
    grouped = rows.groupBy(*keys, "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.min("req_no").alias("first_no"),
        F.max("req_no").alias("last_no"),
        F.sort_array(F.collect_list(F.struct("req_no", "_obj"))).alias("_items"),
    )
    return grouped.select(
        *keys,
        "batch_no",
        "size",
        "first_no",
        "last_no",
        F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["_obj"]), ","), F.lit("]")).alias("body"),
    )
