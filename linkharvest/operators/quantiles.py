"""Exact nearest-rank quantiles per group without gathering a group into one task.

``percentile`` and ``percentile_disc`` buffer every value of a group in one aggregation
buffer, and a rank window sorts the whole group in one task. Here a mergeable sketch first
brackets each target rank (``percentile_approx`` at ``q - margin`` and ``q + margin``), then only
the values inside the bracket, a ``2 * margin`` share of the group, are ranked exactly: by a window
when every band fits one task, else by a range sort spread over many tasks. The rows below the
bracket are merely counted, map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.operators.dimensions import broadcast_if_small
from linkharvest.operators.numbering import keyed_row_number
from linkharvest.session import cut_lineage


def nearest_rank_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    percents: dict[str, int],
    margin: float = 0.002,
    accuracy: int = 100_000,
    max_window_band: int = 2_000_000,
) -> DataFrame:
    """One row per ``group`` with a column per entry of ``percents`` (name -> whole percent).

    Each column is the smallest value with at least that percent of the group's non-null values
    at or below it. The bracketing sketch has a rank error of ``1/accuracy``, far inside
    ``margin``, so every target rank falls inside its bracket. Bands of at most
    ``max_window_band`` values are ranked by a window, wider ones by a range sort.
    """
    vals = df.select(group, value).where(F.col(value).isNotNull())
    names = list(percents)
    brackets = []
    for name in names:
        q = percents[name] / 100.0
        brackets.append(F.percentile_approx(value, max(q - margin, 0.0), accuracy).alias(f"{name}__lo"))
        brackets.append(F.percentile_approx(value, min(q + margin, 1.0), accuracy).alias(f"{name}__hi"))
    bounds = vals.groupBy(group).agg(F.count(F.lit(1)).alias("__n"), F.min(value).alias("__min"), F.max(value).alias("__max"), *brackets)
    # one row per (group, target) with its bracket and exact target rank
    targets = bounds.select(
        group,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("name"),
                        F.when(F.lit(percents[name]) == 0, F.col("__min")).otherwise(F.col(f"{name}__lo")).alias("lo"),
                        F.when(F.lit(percents[name]) == 100, F.col("__max")).otherwise(F.col(f"{name}__hi")).alias("hi"),
                        F.greatest(F.lit(1).cast("long"), ((F.col("__n") * percents[name] + 99) / 100).cast("long")).alias("rank"),
                    )
                    for name in names
                ]
            )
        ).alias("t"),
    ).select(group, "t.*")
    # targets has a few rows per group: staged once (the sketch pass is the costly one) and
    # broadcast, so the values stay where they are
    spark = vals.sparkSession
    targets = cut_lineage(targets, spark, "quantile_targets")
    joined = vals.join(broadcast_if_small(targets), group)
    in_band = (F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))
    # values below each bracket and inside it, counted map-side in one pass
    counts = cut_lineage(
        joined.groupBy(group, "name").agg(
            F.count_if(F.col(value) < F.col("lo")).alias("below"), F.count_if(in_band).alias("in_band")
        ),
        spark,
        "quantile_bands",
    )
    widest = counts.agg(F.max("in_band")).first()[0] or 0
    band = joined.where(in_band)
    if widest <= max_window_band:
        # every band fits one task: rank it with a window
        positioned = band.withColumn("__pos", F.row_number().over(Window.partitionBy(group, "name").orderBy(value)) - 1)
    else:
        # a band of a dominant group: rank it by a range sort spread over many tasks
        positioned = keyed_row_number(spark, band, [group, "name"], [value], "__pos", max_window_group=0)
    ranked = positioned.join(broadcast_if_small(counts.select(group, "name", "below")), [group, "name"]).where(
        F.col("__pos") + 1 + F.col("below") == F.col("rank")
    )
    picked = ranked.groupBy(group).pivot("name", names).agg(F.first(value))
    return picked.select(group, *[F.col(n).cast("double").alias(n) for n in names])
