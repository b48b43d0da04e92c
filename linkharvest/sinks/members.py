"""Dealing compressed records out to archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators.segments import assign_segments
from linkharvest.session import cut_lineage


def staged_members(spark: SparkSession, members: DataFrame, order: list[str], time_col: str, *rule, keys=(), out_col="segment_no") -> DataFrame:
    """``members`` plus ``out_col``, the file that the roll rule gives each (``rule`` as in
    :func:`~linkharvest.operators.segments.assign_segments`). The compressed ``member`` is made once
    and stored; only its size goes through the roll rule."""
    stored = cut_lineage(members.withColumn("_row", F.monotonically_increasing_id()), spark, "archive_members")
    columns = dict.fromkeys(["_row", *keys, *order, time_col])
    sizes = stored.select(*columns, F.length("member").alias("_member_size"))
    files = assign_segments(spark, sizes, order, time_col, "_member_size", *rule, keys=list(keys) or None, out_col=out_col)
    return stored.join(files.select("_row", out_col), "_row").drop("_row")
