"""Delivering crawl batches to crawl jobs, with bounded retry and a receipt per batch.

Batches are first written to an outbox table in the shared work folder, so that a retried
task re-sends exactly the same batches (same ids, same bodies). Delivery then runs on the
executors, one Arrow batch of outbox rows at a time, through an injected ``sender``: a picklable
callable ``sender(job, body) -> None`` that raises on failure. Without a sender the run is a
dry run and every receipt says so. Delivery to an outside service is at-least-once.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECEIPT_SCHEMA = "job string, shard string, batch_id string, size int, status string, attempts int"


class DeliveryFailed(RuntimeError):
    """Raised when some batch could not be delivered within the allowed attempts."""


def _deliver_fn(sender, max_attempts: int, retry_wait: float):
    def deliver(batches):
        for pdf in batches:
            statuses, attempts = [], []
            for job, body in zip(pdf["job"], pdf["body"]):
                if sender is None:
                    statuses.append("dry-run")
                    attempts.append(0)
                    continue
                status, n = "failed", 0
                while n < max_attempts:
                    n += 1
                    try:
                        sender(job, body)
                        status = "delivered"
                        break
                    except Exception:
                        if n < max_attempts:
                            time.sleep(retry_wait)
                statuses.append(status)
                attempts.append(n)
            yield pd.DataFrame(
                {
                    "job": pdf["job"],
                    "shard": pdf["shard"],
                    "batch_id": pdf["batch_id"],
                    "size": pdf["size"].astype("int32"),
                    "status": statuses,
                    "attempts": pd.Series(attempts, dtype="int32"),
                }
            )

    return deliver


def deliver_batches(
    spark: SparkSession,
    batches: DataFrame,
    out_dir: str,
    sender=None,
    max_attempts: int = 3,
    retry_wait: float = 30.0,
    fail_on_error: bool = True,
    replace: bool = False,
) -> DataFrame:
    """Stage ``batches`` (``job, shard, batch_no, size, body``, ...) in an outbox under
    ``out_dir``, deliver each, write receipts to ``out_dir/receipts`` and return the outbox.

    ``batch_id`` is ``job/shard/batch_no``, stable across reruns. ``out_dir`` must be new unless
    ``replace`` is set, which a replayed micro-batch uses to rewrite its own epoch folder.
    """
    mode = "overwrite" if replace else "errorifexists"
    outbox_dir = f"{out_dir}/outbox"
    batches.withColumn(
        "batch_id", F.concat_ws("/", "job", "shard", F.col("batch_no").cast("string"))
    ).write.mode(mode).parquet(outbox_dir)
    outbox = spark.read.parquet(outbox_dir)
    receipts = outbox.select("job", "shard", "batch_id", "size", "body").mapInPandas(
        _deliver_fn(sender, max_attempts, retry_wait), RECEIPT_SCHEMA
    )
    receipts.write.mode(mode).parquet(f"{out_dir}/receipts")
    if fail_on_error and sender is not None:
        failed = spark.read.parquet(f"{out_dir}/receipts").where(F.col("status") == "failed").limit(1).count()
        if failed:
            raise DeliveryFailed(f"undelivered crawl batches; see {out_dir}/receipts")
    return outbox


def read_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Receipts written by :func:`deliver_batches`."""
    return spark.read.parquet(f"{out_dir}/receipts")


def http_put_sender(endpoint: str, timeout: float = 10.0):
    """A sender that PUTs each batch body as JSON to ``endpoint`` with ``{job}`` filled in."""

    def send(job: str, body: str) -> None:
        import urllib.request

        req = urllib.request.Request(
            endpoint.format(job=job), data=body.encode("utf-8"), method="PUT",
            headers={"Content-Type": "application/json"},
        )
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            if resp.status >= 300:
                raise RuntimeError(f"crawl job {job} answered {resp.status}")

    return send
