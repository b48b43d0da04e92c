"""Order-dependent per-key scans made skew-safe by time buckets.

A running aggregate over a key's whole history (a high-water mark, the next event time) is
naturally a window partitioned by the key, which puts a hot key in one task. Both scans here are
associative, so each key's history is cut into time buckets: the scan runs inside each
``(key, bucket)`` and a small table with one row per ``(key, bucket)`` carries the state across
buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def max_before(
    df: DataFrame, keys: list[str], ts: str, tiebreak: str, value: str, out: str, bucket_seconds: int = 3600,
    bucket=None,
) -> DataFrame:
    """``df`` plus ``out``: the greatest ``value`` of the key's rows strictly earlier in
    ``(ts, tiebreak)`` order (null for the first).

    Buckets are ``bucket_seconds`` of ``ts``, or the ``bucket`` column when given; its order must
    agree with the ``(ts, tiebreak)`` order."""
    b = df.withColumn("_b", _bucket(ts, bucket_seconds) if bucket is None else bucket)
    w_in = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col(ts), F.col(tiebreak))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    b = b.withColumn("_in", F.max(value).over(w_in))
    per_bucket = b.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    carry = per_bucket.select(
        *keys,
        "_b",
        F.max("_bmax").over(Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    return b.join(carry, [*keys, "_b"], "left").withColumn(out, F.greatest("_in", "_carry")).drop("_b", "_in", "_carry")


def gaps_longer_than(df: DataFrame, keys: list[str], ts: str, gap_seconds: float, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of consecutive distinct times of each key more than ``gap_seconds`` apart:
    ``keys, last_seen, resumed_at``."""
    times = df.select(*keys, ts).distinct().withColumn("_b", _bucket(ts, bucket_seconds))
    w_in = Window.partitionBy(*keys, "_b").orderBy(ts)
    inside = times.withColumn("_next", F.lead(ts).over(w_in))
    bounds = times.groupBy(*keys, "_b").agg(F.min(ts).alias("_first"))
    following = bounds.select(
        *keys, "_b", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b")).alias("_next_bucket_first")
    )
    joined = inside.join(following, [*keys, "_b"], "left").withColumn(
        "_resume", F.coalesce(F.col("_next"), F.col("_next_bucket_first"))
    )
    gap_us = int(gap_seconds * 1_000_000)
    return joined.where(
        F.col("_resume").isNotNull() & ((F.unix_micros("_resume") - F.unix_micros(ts)) > F.lit(gap_us))
    ).select(*keys, F.col(ts).alias("last_seen"), F.col("_resume").alias("resumed_at"))
