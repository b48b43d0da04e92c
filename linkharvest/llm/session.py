"""Session settings of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linkharvest.session import prepare_session

ARROW_ROWS = 1_000


def prepare(spark: SparkSession, scan_rows: int = 4096) -> None:
    """As every job of the library, and with Arrow batches small enough for whole documents: a
    Python worker gets at most 1,000 rows or 4 MB at once, and a longer single row alone.
    ``scan_rows`` is how many rows a Parquet scan decodes at once."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(scan_rows))
