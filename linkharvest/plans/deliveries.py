"""Jobs over the log of crawl-batch deliveries. Each public function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators import crawl, deliveries
from linkharvest.operators.numbering import keyed_row_number
from linkharvest.session import cut_lineage, prepare_session, work_dir
from linkharvest.sinks.delivery import deliver_batches
from linkharvest.sources.tables import read_table

REPLAY_BATCH_SIZE = 100


def crawl_delivery_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl batches that exhausted their retries, per crawl job and UTC day."""
    prepare_session(spark)
    return deliveries.delivery_failures(read_table(spark, data_dir, "crawl_deliveries"))


def undelivered_request_replay(spark: SparkSession, data_dir: str, sender=None) -> DataFrame:
    """Finds the crawl requests that their job never accepted and delivers them in new batches of
    100. Batches with unreadable bodies are written to the shared work area with the reason."""
    prepare_session(spark)
    log, out = read_table(spark, data_dir, "crawl_deliveries"), work_dir(spark, "request_replay")
    bodies = cut_lineage(deliveries.exhausted_bodies(log), spark, "exhausted_bodies")
    deliveries.unreadable_bodies(bodies).write.parquet(f"{out}/rejects")
    lost = cut_lineage(deliveries.undelivered_requests(log, bodies), spark, "undelivered_requests")
    numbered = cut_lineage(keyed_row_number(spark, lost, ["job"], ["batch_no", "pos"], "req_no"), spark, "replayed_requests")
    batches = crawl.batch_numbered(numbered.withColumn("shard", F.lit("replay")), ["job", "shard"], REPLAY_BATCH_SIZE)
    deliver_batches(spark, batches, f"{out}/batches", sender=sender)
    return numbered.select("job", "u", "v", "batch_no", F.floor(F.col("req_no") / REPLAY_BATCH_SIZE).alias("new_batch_no"))
