"""Ingest counters: totals per source and cumulative series reported at a fixed period.

Counter events are rows ``(source, metric, at)``. Totals are plain counts with map-side partial
aggregation. The periodic series counts events per epoch-aligned window, fills idle windows from
a generated sequence, and turns window counts into running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counter_totals(outcomes: DataFrame, expected: list[tuple[str, str]]) -> DataFrame:
    """``source, metric, total`` with a row (zero if need be) for every expected pair."""
    counts = outcomes.groupBy("source", "metric").agg(F.count(F.lit(1)).alias("total"))
    spark = outcomes.sparkSession
    wanted = spark.createDataFrame(expected, "source string, metric string")
    return wanted.join(counts, ["source", "metric"], "left").select(
        "source", "metric", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total")
    )


def counter_series(outcomes: DataFrame, base: str, every_seconds: int = 300, metrics: list[str] | None = None) -> DataFrame:
    """Cumulative counts per metric at the end of every ``every_seconds`` window, from the window
    of the first event to that of the last, idle windows included.

    ``line`` renders each point as ``{base}.{metric} {total} {window_end epoch seconds}``.
    """
    step = every_seconds
    ev = outcomes.select("metric", (F.floor(F.unix_seconds("at") / step) * step).cast("long").alias("w"))
    per_window = ev.groupBy("metric", "w").agg(F.count(F.lit(1)).alias("n"))
    # windows are generated per metric from the overall bounds: their number depends on the time
    # span and period, not on the data volume
    per_metric = ev.groupBy("metric").agg(F.min("w").alias("lo"), F.max("w").alias("hi"))
    if metrics:
        # every named metric gets a series, zeros included, even without events of its own
        named = outcomes.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
        per_metric = per_metric.unionByName(named.select("metric", F.lit(None).cast("long").alias("lo"), F.lit(None).cast("long").alias("hi")))
        per_metric = per_metric.groupBy("metric").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    everywhere = Window.partitionBy()
    bounded = per_metric.select(
        "metric", F.min("lo").over(everywhere).alias("lo"), F.max("hi").over(everywhere).alias("hi")
    )
    grid = bounded.select("metric", F.explode(F.sequence("lo", "hi", F.lit(step).cast("long"))).alias("w"))
    filled = grid.join(per_window, ["metric", "w"], "left").fillna(0, ["n"])
    running = Window.partitionBy("metric").orderBy("w").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = filled.select(
        "metric",
        (F.col("w") + step).alias("end_s"),
        F.sum("n").over(running).cast("bigint").alias("total"),
    )
    return series.select(
        "metric",
        F.timestamp_seconds("end_s").alias("window_end"),
        "total",
        F.format_string(f"{base}.%s %d %d", F.col("metric"), F.col("total"), F.col("end_s")).alias("line"),
    )
