"""Consecutive row numbers over a whole table, or within groups, without moving a group into
one task.

``row_number()`` over a window with no partition key moves every row into one task. Here the
table is range-sorted across many partitions, each row gets its partition id and its place in the
partition, the per-partition row counts (one row per partition) are turned into starting
offsets, and each row's number is its partition's offset plus its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkharvest.operators.dimensions import broadcast_if_small
from linkharvest.session import cut_lineage

_PLACE_BITS = 33


def global_row_number(spark: SparkSession, df: DataFrame, order: list, name: str = "row_no") -> DataFrame:
    """``df`` plus ``name``: 0-based position in ``order`` (which should be a total order).

    The sorted, tagged table is staged once in the shared work folder so that the counting pass
    and the numbering pass see identical partitions.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))).alias("_place"),
    )
    staged = cut_lineage(tagged, spark, "numbering")
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    )
    # one row per partition of the staged table: bounded by the partition count, not the data
    numbered = staged.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        *df.columns, (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_place")).cast("long").alias(name)
    )


def keyed_row_number(
    spark: SparkSession,
    df: DataFrame,
    keys: list[str],
    order: list,
    name: str = "row_no",
    max_window_group: int = 2_000_000,
) -> DataFrame:
    """``df`` plus ``name``: 0-based position within each group of ``keys`` in ``order``.

    Equal to ``row_number() - 1`` over a window partitioned by ``keys``. Group sizes are counted
    first (aggregated map-side); when the largest group has at most ``max_window_group`` rows
    that window is used, since one task per group is then safe. Otherwise no group is moved into
    one task: the table is range-sorted by keys and order, so a hot group is spread over several
    partitions. Each (partition, group) span is counted, and a group's offset in a partition is
    the sum of its spans in earlier partitions. The span table has about one row per group plus
    one per partition.
    """
    if max_window_group > 0:
        largest = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
        if largest <= max_window_group:
            w = Window.partitionBy(*keys).orderBy(*order)
            return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))
    tagged = df.orderBy(*keys, *order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))).alias("_place"),
    )
    staged = cut_lineage(tagged, spark, "keyed_numbering")
    spans = staged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        F.col("_pid").alias("_span_pid"),
        *[F.col(k).alias(f"_span_{k}") for k in keys],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    # staged as well: the size check and the join then read a small table, not the span pass
    offsets = cut_lineage(offsets, spark, "keyed_numbering_spans")
    on = [staged["_pid"] == offsets["_span_pid"]] + [staged[k].eqNullSafe(offsets[f"_span_{k}"]) for k in keys]
    numbered = staged.join(broadcast_if_small(offsets), on)
    return numbered.select(*df.columns, (F.col("_place") + F.col("_shift")).cast("long").alias(name))
