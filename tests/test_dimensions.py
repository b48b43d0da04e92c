"""Size-checked broadcast of dimension tables."""

from linkharvest.operators.dimensions import broadcast_if_small


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimension_is_broadcast_and_large_is_shuffled(spark):
    facts = spark.range(1000).selectExpr("id % 10 AS k", "id")
    dim = spark.range(10).selectExpr("id AS k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = facts.join(broadcast_if_small(dim, max_rows=10), "k", "left_semi")
        large = facts.join(broadcast_if_small(dim, max_rows=9), "k", "left_semi")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
