"""Row numbering within groups and over whole tables, checked against plain windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from linkharvest.operators.numbering import global_row_number, keyed_row_number


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of the rows share one key; a few keys are null
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randrange(40)}")
        rows.append((key, rnd.randrange(10**6), i))
    return rows


def test_keyed_numbering_equals_window_with_hot_and_null_keys(spark):
    df = spark.createDataFrame(_skewed_rows(), "shard string, t long, i long").repartition(5)
    saved = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = keyed_row_number(spark, df, ["shard"], ["t", "i"], "n", max_window_group=0)
        parts = got.select(F.spark_partition_id()).distinct().count()
        got_rows = sorted(tuple(r) for r in got.select("i", "n").collect())
        # groups under the bound take the window path, with the same numbers
        small = keyed_row_number(spark, df, ["shard"], ["t", "i"], "n")
        small_rows = sorted(tuple(r) for r in small.select("i", "n").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", saved)
    w = Window.partitionBy("shard").orderBy("t", "i")
    want = sorted(tuple(r) for r in df.select("i", (F.row_number().over(w) - 1).alias("n")).collect())
    assert got_rows == want
    assert small_rows == want
    assert parts > 1


def test_global_numbering_is_a_dense_sequence_in_order(spark):
    df = spark.createDataFrame(_skewed_rows(1000), "shard string, t long, i long").repartition(4)
    got = global_row_number(spark, df, ["t", "i"], "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1000))
    assert [(r["t"], r["i"]) for r in got] == sorted((r["t"], r["i"]) for r in got)


def test_nearest_rank_quantiles_match_brute_force_on_skewed_groups(spark):
    import math

    from linkharvest.operators.quantiles import nearest_rank_quantiles

    rnd = random.Random(11)
    rows = []
    for i in range(6000):
        # one group has most rows; values repeat often and some are null
        g = "hot" if i % 5 else f"g{i % 3}"
        v = None if i % 41 == 0 else float(rnd.choice([rnd.randrange(50), rnd.randrange(10**5)]))
        rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    percents = {"p0": 0, "p50": 50, "p90": 90, "p99": 99, "p100": 100}
    got = {r.g: tuple(r[n] for n in percents) for r in nearest_rank_quantiles(df, "g", "v", percents).collect()}
    # the same with every band ranked by the range sort rather than a window
    spread = nearest_rank_quantiles(df, "g", "v", percents, max_window_band=0)
    assert {r.g: tuple(r[n] for n in percents) for r in spread.collect()} == got
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        want[g] = tuple(vals[max(1, math.ceil(len(vals) * p / 100)) - 1] for p in percents.values())
    assert got == want
