"""Assigning ordered records to archive files by size, age and UTC day (the archivers' roll rule).

A record goes to the current file. Before a record, a new file starts if the record's UTC day
differs from the day of the file's first record (when rolling daily). After a record, the next
file starts if the file's total size is strictly above ``size_limit`` or the record's time is at
least ``time_limit`` seconds after the file's first record. Totals restart with each file, so a
running sum divided by the limit gives different files: the rule is a sequential automaton.

Parallelism comes from places where a new file is certain whatever came before:

* with ``keys``, each key (for example a topic partition) is its own sequence;
* when rolling daily, every file holds one UTC day, so a change of day between two consecutive
  records always starts a file. The single global order is cut there into runs.

Each run is then streamed through the automaton in order by one Arrow pass (``mapInPandas`` over
data hash-partitioned by run and sorted within partitions), keeping a few scalars of state and
never gathering a run in memory. Global file numbers are run offsets plus local numbers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkharvest.operators.numbering import global_row_number

_BUCKET_ROWS = 1 << 20


def _automaton(size_limit, time_limit_us, daily):
    def run(batches):
        cur_run = object()
        seg = 0
        first_t = 0
        first_day = None
        total = 0
        roll = False
        for pdf in batches:
            out = []
            for run_id, t, size, day in zip(pdf["_run"], pdf["_t"], pdf["_size"], pdf["_day"]):
                if run_id != cur_run:
                    cur_run, seg, first_t, first_day, total, roll = run_id, 0, t, day, 0, False
                elif roll or (daily and day != first_day):
                    seg, first_t, first_day, total, roll = seg + 1, t, day, 0, False
                out.append(seg)
                total += int(size)
                if total > size_limit or (time_limit_us is not None and t - first_t >= time_limit_us):
                    roll = True
            yield pd.DataFrame({"_run": pdf["_run"], "_seq": pdf["_seq"], "_local": pd.Series(out, dtype="int64")})

    return run


def _day_runs(spark: SparkSession, records: DataFrame, order: list[str], time_col: str) -> DataFrame:
    """Adds ``_seq`` (global position) and ``_run`` (position of the run's first record); a run
    is a maximal block of consecutive records with the same UTC day."""
    numbered = global_row_number(spark, records, order, "_seq").withColumn("_d", F.to_date(time_col))
    prev = numbered.select((F.col("_seq") + 1).alias("_seq"), F.col("_d").alias("_prev_d"))
    flagged = numbered.join(prev, "_seq", "left").withColumn(
        "_start", F.col("_prev_d").isNull() | (F.col("_d") != F.col("_prev_d"))
    )
    flagged = flagged.withColumn("_bucket", F.floor(F.col("_seq") / F.lit(_BUCKET_ROWS)))
    w_in = Window.partitionBy("_bucket").orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_run_in", F.max(F.when(F.col("_start"), F.col("_seq"))).over(w_in))
    # one row per bucket of a million positions: the carried run start of earlier buckets
    last_start = flagged.groupBy("_bucket").agg(F.max(F.when(F.col("_start"), F.col("_seq"))).alias("_last"))
    carry = last_start.select(
        "_bucket",
        F.max("_last").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    return (
        flagged.join(carry, "_bucket", "left")
        .withColumn("_run", F.coalesce(F.col("_run_in"), F.col("_carry")))
        .drop("_d", "_prev_d", "_start", "_bucket", "_run_in", "_carry")
    )


def assign_segments(
    spark: SparkSession,
    records: DataFrame,
    order: list[str],
    time_col: str,
    size_col: str,
    size_limit: int,
    time_limit: float | None = None,
    daily: bool = False,
    keys: list[str] | None = None,
    out_col: str = "segment_no",
) -> DataFrame:
    """``records`` plus ``out_col``: the archive file number of each record, from 0 per key (or
    over the whole table without keys)."""
    time_limit_us = None if time_limit is None else int(time_limit * 1_000_000)
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        seq = records.withColumn("_seq", F.row_number().over(w))
        seq = seq.withColumn("_run", F.to_json(F.array(*[F.col(k).cast("string") for k in keys])))
    else:
        seq = _day_runs(spark, records, order, time_col) if daily else global_row_number(
            spark, records, order, "_seq"
        ).withColumn("_run", F.lit(0).cast("long"))
        seq = seq.withColumn("_run", F.col("_run").cast("string"))
    prepared = seq.select(
        "*",
        F.unix_micros(F.col(time_col)).alias("_t"),
        F.col(size_col).cast("long").alias("_size"),
        F.to_date(time_col).cast("string").alias("_day"),
    )
    streamed = (
        prepared.select("_run", "_seq", "_t", "_size", "_day")
        .repartition("_run")
        .sortWithinPartitions("_run", "_seq")
        .mapInPandas(_automaton(size_limit, time_limit_us, daily), "_run string, _seq long, _local long")
    )
    if keys:
        numbered = prepared.join(streamed, ["_run", "_seq"])
        return numbered.withColumn(out_col, F.col("_local")).drop("_run", "_seq", "_t", "_size", "_day", "_local")
    per_run = streamed.groupBy("_run").agg((F.max("_local") + 1).alias("_n"))
    offsets = per_run.select(
        "_run", F.coalesce(F.sum("_n").over(Window.orderBy(F.col("_run").cast("long")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    numbered = prepared.join(streamed, ["_run", "_seq"]).join(offsets, "_run")
    return numbered.withColumn(out_col, (F.col("_off") + F.col("_local")).cast("long")).drop(
        "_run", "_seq", "_t", "_size", "_day", "_local", "_off"
    )
