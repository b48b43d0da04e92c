"""What every job's session promises."""

import pandas as pd
from pyspark.sql import functions as F

from linkharvest.session import prepare_session


def test_python_gets_few_long_rows_at_once(spark):
    prepare_session(spark)
    files = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("data"))
    counts = files.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
    assert max(r["n"] for r in counts.collect()) <= 5


def test_python_functions_get_few_long_bodies_at_once(spark):
    prepare_session(spark)
    together = F.pandas_udf(lambda bodies: pd.Series([len(bodies)] * len(bodies)), "long")
    bodies = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("body"))
    assert max(r["n"] for r in bodies.select(together("body").alias("n")).collect()) <= 5
