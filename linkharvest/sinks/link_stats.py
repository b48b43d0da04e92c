"""The weekly citation statistics job's seven stored outputs.

Outputs, each a folder of text files below ``out_dir``: ``edits.count``, ``articles.count``,
``languages.count``, ``editors.count``, ``citations.count`` (one number each), ``days`` (sorted
UTC days) and ``links-by-article-count`` (tab-separated ``link``, ``num_articles``, most cited
first).

The deduplicated event log feeds every output, so it is written once as parquet in the output
folder and the seven outputs read that table instead of recomputing the deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators import citations as C

COUNT_OUTPUTS = ("edits", "articles", "languages", "editors", "citations")


def write_link_stats(spark: SparkSession, link_events: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven outputs under ``out_dir`` and return one row of totals.

    Returned columns: ``edits, articles, editors, languages, days, citations, ranked_links``.
    """
    staged = f"{out_dir}/_distinct_events"
    link_events.select(*C.EVENT_COLUMNS).distinct().write.mode("errorifexists").parquet(staged)
    events = spark.read.parquet(staged)

    cites = C.citations(events)
    cites_dir = f"{out_dir}/_citations"
    cites.write.mode("errorifexists").parquet(cites_dir)
    cites = spark.read.parquet(cites_dir)

    totals = {
        "edits": events.agg(F.count(F.lit(1)).alias("total")),
        "articles": events.agg(F.count_distinct("article").alias("total")),
        "languages": events.agg(F.count_distinct("language").alias("total")),
        "editors": events.agg(F.count_distinct("editor").alias("total")),
        "citations": cites.agg(F.count("timestamp").alias("total")),
    }
    for name, df in totals.items():
        df.select(F.col("total").cast("string")).coalesce(1).write.mode("errorifexists").text(f"{out_dir}/{name}.count")

    C.active_days(events).coalesce(1).write.mode("errorifexists").text(f"{out_dir}/days")

    ranking = (
        cites.select("article", "link")
        .where(F.col("article").isNotNull())
        .groupBy("link")
        .agg(F.count_distinct("article").alias("num_articles"))
        .orderBy(F.col("num_articles").desc(), F.col("link").asc())
    )
    ranking.select(F.concat_ws("\t", "link", F.col("num_articles").cast("string"))).write.mode("errorifexists").text(
        f"{out_dir}/links-by-article-count"
    )

    return read_link_stats(spark, out_dir)


def read_link_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row of totals from a folder written by :func:`write_link_stats`."""
    parts = [
        spark.read.text(f"{out_dir}/{name}.count").select(F.lit(name).alias("name"), F.col("value").cast("bigint").alias("n"))
        for name in COUNT_OUTPUTS
    ]
    parts.append(spark.read.text(f"{out_dir}/days").select(F.lit("days").alias("name"), F.lit(1).cast("bigint").alias("n")))
    parts.append(
        spark.read.text(f"{out_dir}/links-by-article-count").select(
            F.lit("ranked_links").alias("name"), F.lit(1).cast("bigint").alias("n")
        )
    )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    names = ("edits", "articles", "editors", "languages", "days", "citations", "ranked_links")
    return rows.agg(*[F.coalesce(F.sum(F.when(F.col("name") == n, F.col("n"))), F.lit(0)).cast("bigint").alias(n) for n in names])
