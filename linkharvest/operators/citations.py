"""Citation statistics over the saved link-event log.

The log holds one row per edit that added links: ``article, editor, delta, comment, language,
now (epoch ms), links array<string>``. Rows can repeat exactly, so the statistics first remove
whole-record duplicates. Links are split once more on white space, since a stored link may hold
several space-separated URLs.

Plans are shaped for very large logs: counts that do not depend on whole-record deduplication
skip it (deduplicating seven columns including an array is the most expensive shuffle here), and
every distinct count is a two-phase aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkharvest.functions.text import iso_millis, split_on_space
from linkharvest.operators.crawl import ARCHIVE_HOST

EVENT_COLUMNS = ["article", "editor", "delta", "comment", "language", "now", "links"]


def count_distinct_by(df: DataFrame, keys: list[str], col: str, name: str) -> DataFrame:
    """Distinct non-null ``col`` values per ``keys`` as ``name``, skew-safe.

    A single ``count_distinct`` per group shuffles on the group keys alone, which sends every
    distinct value of a hot key to one task. Here the distinct ``(keys, col)`` pairs are shuffled
    on all their columns, and only partial counts (one row per key and partition) are shuffled on
    the keys.
    """
    return df.select(*keys, col).distinct().groupBy(*keys).agg(F.count(col).alias(name))


def distinct_link_events(link_events: DataFrame) -> DataFrame:
    """Whole-record duplicates removed, then ``article, editor, timestamp, language, links``.

    ``timestamp`` is ``now`` rendered as UTC ISO text with milliseconds.
    """
    return link_events.select(*EVENT_COLUMNS).distinct().select(
        "article",
        "editor",
        iso_millis("now").alias("timestamp"),
        "language",
        "links",
    )


def link_pieces(events: DataFrame, *keep: str) -> DataFrame:
    """One row per white-space separated, non-empty piece of each links element, as ``link``."""
    return events.select(*keep, F.explode(F.flatten(F.transform("links", split_on_space))).alias("link"))


def citations(link_events: DataFrame) -> DataFrame:
    """Distinct ``(timestamp, article, link)`` triples.

    The triple set does not change under whole-record deduplication, so pieces are taken from
    the raw log and deduplicated once.
    """
    pieces = link_pieces(link_events.select("now", "article", "links"), "now", "article")
    return pieces.select(iso_millis("now").alias("timestamp"), "article", "link").distinct()


def links_by_article_count(link_events: DataFrame) -> DataFrame:
    """Distinct citing articles per link, most cited first, ties by link.

    Counting distinct non-null articles per link needs only the set of ``(article, link)``
    pairs, which deduplication of records and of timestamps leaves unchanged. The pair
    distinct is partially aggregated map-side; a link present in many rows collapses to one row
    per map task before the shuffle.
    """
    pairs = link_pieces(link_events.select("article", "links"), "article")
    return count_distinct_by(pairs, ["link"], "article", "num_articles").orderBy(
        F.col("num_articles").desc(), F.col("link").asc()
    )


def _total(df: DataFrame, expr) -> DataFrame:
    return df.agg(expr.alias("total"))


def edit_count(link_events: DataFrame) -> DataFrame:
    """Number of distinct link events (whole-record distinct rows)."""
    return _total(link_events.select(*EVENT_COLUMNS).distinct(), F.count(F.lit(1)))


def article_count(link_events: DataFrame) -> DataFrame:
    """Distinct non-null article titles; exact comparison."""
    return _total(link_events, F.count_distinct("article"))


def editor_count(link_events: DataFrame) -> DataFrame:
    """Distinct non-null language-qualified editors."""
    return _total(link_events, F.count_distinct("editor"))


def language_count(link_events: DataFrame) -> DataFrame:
    """Distinct non-null languages."""
    return _total(link_events, F.count_distinct("language"))


def active_days(link_events: DataFrame) -> DataFrame:
    """Distinct UTC days (``yyyy-MM-dd``) of ``now``, ascending."""
    return (
        link_events.select(F.substring(iso_millis("now"), 1, 10).alias("day"))
        .distinct()
        .orderBy("day")
    )


def citation_count(link_events: DataFrame) -> DataFrame:
    """Number of distinct citations with a non-null timestamp."""
    return _total(citations(link_events), F.count("timestamp"))


def language_citation_summary(link_events: DataFrame) -> DataFrame:
    """Per language (null its own group): edits, distinct articles, editors and link pieces."""
    events = link_events.select(*EVENT_COLUMNS).distinct()
    per_lang = events.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_edits"),
        F.count_distinct("article").alias("n_articles"),
        F.count_distinct("editor").alias("n_editors"),
    )
    links = count_distinct_by(link_pieces(link_events.select("language", "links"), "language"), ["language"], "link", "n_links")
    return (
        per_lang.join(links, per_lang["language"].eqNullSafe(links["language"]), "left")
        .select(
            per_lang["language"],
            "n_edits",
            "n_articles",
            "n_editors",
            F.coalesce(links["n_links"], F.lit(0)).cast("bigint").alias("n_links"),
        )
    )


def link_first_seen(link_events: DataFrame) -> DataFrame:
    """Per link piece: first and last citation time, and the number of distinct events citing it.

    Each distinct event contributes each of its pieces once (``array_distinct``), so a plain
    row count per link is the number of distinct events containing it.
    """
    events = link_events.select(*EVENT_COLUMNS).distinct()
    pieces = events.select(
        "now", F.explode(F.array_distinct(F.flatten(F.transform("links", split_on_space)))).alias("link")
    )
    return pieces.groupBy("link").agg(
        F.timestamp_millis(F.min("now")).alias("first_seen"),
        F.timestamp_millis(F.max("now")).alias("last_seen"),
        F.count(F.lit(1)).alias("n_edits"),
    )


def link_host(link: str = "link"):
    """Lower-cased text between ``://`` and the next ``/``, ``?``, ``#`` or end; null without ``://``."""
    return F.when(
        F.col(link).contains("://"),
        F.lower(F.regexp_extract(F.col(link), r"^.*?://([^/?#]*)", 1)),
    )


def cited_host_ranking(link_events: DataFrame) -> DataFrame:
    """Hosts of cited links by distinct citing articles, distinct links and citation rows."""
    cites = citations(link_events).withColumn("host", link_host()).where(F.col("host").isNotNull())
    return (
        cites.groupBy("host")
        .agg(
            F.count_distinct("article").alias("n_articles"),
            F.count_distinct("link").alias("n_links"),
            F.count(F.lit(1)).alias("n_citations"),
        )
        .orderBy(F.col("n_articles").desc(), F.col("host").asc())
    )


def cited_site(link: str = "link"):
    """``site`` and ``archived`` of a link: its host, or for a web archive's copy (``/web/{time}/{address}``)
    that of the original. Null for other archive links and links without ``://``."""
    host, address = link_host(link), r"(?s)^.*?://[^/?#]*/web/[^/]+/(.*://.*)$"
    original = F.regexp_extract(link, address, 1)
    archive = (host == ARCHIVE_HOST) | host.endswith("." + ARCHIVE_HOST)
    site = F.when(~archive, host).when(original != "", F.lower(F.regexp_extract(original, r"(?s)^.*?://([^/?#]*)", 1)))
    return F.struct(site.alias("site"), archive.alias("archived"))


def archived_citation_share(link_events: DataFrame) -> DataFrame:
    """Per site: citations of its pages, of archived copies of them, and the copies' share."""
    cites = citations(link_events).select("article", cited_site().alias("cited")).select("article", "cited.*").where("site is not null")
    n_archived = F.count_if("archived")
    return cites.groupBy(F.col("site").alias("host")).agg(
        F.count_if(~F.col("archived")).alias("n_direct"), n_archived.alias("n_archived"), F.count_distinct("article").alias("n_articles"),
        (n_archived / F.count("*")).alias("archived_share"),
    )


def approx_distinct_links_daily(link_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, HyperLogLog++ estimates of distinct cited links and articles.

    One pass with no distinct shuffle: each map task keeps a fixed-size sketch per day.
    """
    pieces = link_pieces(link_events.select("now", "article", "links"), "now", "article")
    return pieces.groupBy(F.substring(iso_millis("now"), 1, 10).alias("day")).agg(
        F.approx_count_distinct("link", rsd).alias("links"),
        F.approx_count_distinct("article", rsd).alias("articles"),
    )


def approx_top_cited_links(link_events: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` links by distinct citing articles, computed over fixed-width hashes.

    Articles and links are replaced by 64-bit and 96-bit hashes, so the distinct-pair shuffle
    moves 20 bytes per pair whatever the URL length; hash collisions are the only source of
    error. The top ``k`` hashes are found with a bounded top-k (no global sort), and their link
    text is recovered by a semi-join against a broadcast of those ``k`` keys.
    """
    pieces = link_pieces(link_events.select("article", "links").where(F.col("article").isNotNull()), "article")
    keyed = pieces.select(
        F.xxhash64("article").alias("a"),
        F.xxhash64("link").alias("l1"),
        F.hash("link").alias("l2"),
        "link",
    )
    counts = keyed.select("a", "l1", "l2").distinct().groupBy("l1", "l2").agg(F.count(F.lit(1)).alias("estimate"))
    top = counts.orderBy(F.col("estimate").desc(), F.col("l1"), F.col("l2")).limit(k)
    names = keyed.join(F.broadcast(top.select("l1", "l2")), ["l1", "l2"], "left_semi").groupBy("l1", "l2").agg(
        F.min("link").alias("link")
    )
    ranked = top.join(F.broadcast(names), ["l1", "l2"], "inner")
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("estimate").desc(), F.col("link"))).cast("int").alias("rank"),
        "link",
        "estimate",
    )
