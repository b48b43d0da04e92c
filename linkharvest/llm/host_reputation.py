"""URL filtering by lists of rules and by the reputation of hosts.

A host's share of bad pages is estimated from few pages, so it is drawn towards the share of its
registered domain, that towards its suffix, and that towards the whole crawl: each level's counts
update a beta prior centred on the level above. How strongly a level is drawn up is fitted from
how far its members really differ. A host is blocked when even the lower bound of its share lies
clearly above the share of the whole crawl.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkharvest.llm.repetition import MIN_WORDS, measure
from linkharvest.llm.session import prepare
from linkharvest.llm.words import blocks
from linkharvest.session import cut_lineage

#: suffixes of two labels under which domains are registered, unless others are given; any other suffix
#: is the last label
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.uk")
LEVELS = ("suffix", "domain", "host")
#: most symbols such as ``#``, ``*`` and ``|`` that a page may have for 100 words
SYMBOL_LIMIT = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host and path, like ``example.com/en/``) that fits: its host is the
    URL's or a parent of it, and the URL's path starts with its path. Of equally long ones the last by
    text counts. Null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _names(host: Column, suffixes: tuple[str, ...]) -> dict[str, Column]:
    host = F.regexp_replace(host, ":[0-9]*$", "")
    labels = F.split(host, r"\.")
    two = F.substring_index(host, ".", -2)
    long = two.isin(*suffixes) & (F.size(labels) > 2)
    return {
        "suffix": F.when(long, two).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(long, F.substring_index(host, ".", -3)).otherwise(two),
    }


def host_bounds(pages: DataFrame, z: float = 1.645, suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``host, pages, bad_share, bad_share_low, crawl_share`` for each host of ``pages`` (``host``, ``bad`` boolean).

    ``bad_share`` is the posterior mean, ``bad_share_low`` lies ``z`` standard deviations below,
    and ``crawl_share`` is the share of all pages. Pages whose ``bad`` is null count for no host; a host without any other page keeps its domain's share.
    """
    spark = pages.sparkSession
    prepare(spark)
    # one row a host from here on; a host with most of the pages is summed before the shuffle
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.count(F.when(F.col("bad"), 1)).alias("k"))
    hosts = cut_lineage(hosts.withColumns(_names(F.col("host"), suffixes)), spark, "host_outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    # a member's own pages do not count twice: the level above speaks for its other members
    others = (F.col("all_a") - F.col("k")) / (F.col("all_a") + F.col("all_b") - F.col("n"))
    above, share = None, F.lit(((total["k"] or 0) + 1) / ((total["n"] or 0) + 2))
    crawl_share = share.alias("crawl_share")
    for level in LEVELS:
        keys = LEVELS[: LEVELS.index(level) + 1]
        sums = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        sums = sums.withColumn("m", share) if above is None else sums.join(above, list(keys[:-1])).withColumn("m", others)
        # E (k - n m)^2 = m (1 - m) n (1 + (n - 1) r), where r = 1 / (strength + 1) is how much members differ
        spread = F.col("m") * (1 - F.col("m")) * F.col("n")
        fit = sums.agg(F.sum((F.col("k") - F.col("n") * F.col("m")) ** 2 - spread).alias("more"), F.sum(spread * (F.col("n") - 1)).alias("most")).first()
        r = min(0.5, max(0.001, (fit["more"] or 0) / fit["most"])) if fit["most"] else 0.5
        strength = 1 / r - 1
        a, b = F.col("k") + F.col("m") * strength, F.col("n") - F.col("k") + (1 - F.col("m")) * strength
        sums = sums.withColumns({"a": a, "b": b})
        above = cut_lineage(sums.select(*keys, "n", "a", "b"), spark, "reputation")
        result, above = above, above.select(*keys, F.col("a").alias("all_a"), F.col("b").alias("all_b"))
    mean, size = F.col("a") / (F.col("a") + F.col("b")), F.col("a") + F.col("b")
    return result.select(
        "host", F.col("n").alias("pages"), mean.alias("bad_share"),
        F.greatest(F.lit(0.0), mean - z * F.sqrt(mean * (1 - mean) / (size + 1))).alias("bad_share_low"), crawl_share,
    )


def _label(batches):
    for batch in batches:
        bad, known = [], []
        for block in blocks(batch.column(2)):
            counts = measure(block)
            repeats = (counts["n_words"] >= MIN_WORDS) & counts["base_failed"]
            bad.append(repeats | (counts["n_symbols"] * 100 > SYMBOL_LIMIT * counts["n_words"]))
            known.append(counts["n_words"] > 0)
        if bad:
            labels = pa.array(np.concatenate(bad), mask=~np.concatenate(known))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), labels], names=["page_id", "url", "bad"])


def label_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, bad`` for each row of ``pages`` (``page_id, url, html``), judged by its own text.

    A page is bad when more than half of its words lie in repeated three-word runs, or when it has more
    than ``SYMBOL_LIMIT`` symbols for 100 words. The stricter limits for documents do not fit pages,
    which repeat their titles and menus. Texts under 50 words are judged by symbols alone; ``bad``
    is null for a page without text.
    """
    prepare(pages.sparkSession)
    text = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    text = F.regexp_replace(text, r"&(#?\w+);", " ")
    return pages.select("page_id", "url", text.alias("text")).mapInArrow(_label, "page_id long, url string, bad boolean")


def judge_urls(
    pages: DataFrame, allow: list[str], block: list[str], odds: float = 1.5, suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share_low`` for each row of ``pages`` (``page_id, url, bad``).

    The longest fitting rule decides (a rule on both lists blocks); without one the host's
    reputation does: it blocks where the odds of a bad page are, even at the lower bound, over
    ``odds`` times those of the whole crawl. A null URL, or one without ``://``, has an empty host, which is judged like
    any other.
    """
    spark = pages.sparkSession
    seen = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "bad")
    seen = cut_lineage(seen, spark, "judged_urls")
    rule = longest_rule(F.col("host"), F.col("path"), [*allow, *block])
    low, crawl = F.col("bad_share_low"), F.col("crawl_share")
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block)).otherwise(low * (1 - crawl) > odds * crawl * (1 - low))
    return seen.withColumn("rule", rule).join(host_bounds(seen, suffixes=suffixes), "host", "left").select(
        "page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "bad_share_low"
    )
