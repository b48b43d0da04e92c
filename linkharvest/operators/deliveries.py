"""The log of crawl-batch deliveries: batches that their job never accepted, and their requests.

Each row of the log is one attempt to deliver the batch ``(job, batch_no)``; an attempt may be logged
twice. Only status 200 means that the job took the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions.text import json_value, string_field

ACCEPTED = 200


def exhausted_batches(deliveries: DataFrame, min_attempts: int = 5) -> DataFrame:
    """Batches with at least ``min_attempts`` attempts, none of them accepted: ``job, batch_no,
    n_attempts`` and the ``attempt, attempted_at, size`` of the last one."""
    tries = deliveries.select("job", "batch_no", "attempt", "attempted_at", "size", "status").distinct()
    batches = tries.groupBy("job", "batch_no").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == ACCEPTED).alias("n_accepted"),
        F.max(F.struct("attempt", "attempted_at", "size")).alias("last"),
    )
    return batches.where((F.col("n_attempts") >= min_attempts) & (F.col("n_accepted") == 0)).select(
        "job", "batch_no", "n_attempts", "last.*"
    )


def delivery_failures(deliveries: DataFrame, min_attempts: int = 5) -> DataFrame:
    """Exhausted batches per job and UTC day of their last attempt, with attempts and sizes."""
    return exhausted_batches(deliveries, min_attempts).groupBy("job", F.to_date("attempted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("size").cast("bigint").alias("n_requests"),
        F.max("size").cast("int").alias("max_size"),
    )


def exhausted_bodies(deliveries: DataFrame, min_attempts: int = 5) -> DataFrame:
    """``job, batch_no, body`` of each exhausted batch, as last sent."""
    last = exhausted_batches(deliveries, min_attempts).select("job", "batch_no", "attempt")
    return deliveries.join(last, ["job", "batch_no", "attempt"]).dropDuplicates(["job", "batch_no"]).select("job", "batch_no", "body")


def _items():
    return F.try_variant_get(json_value(F.col("body")), "$", "array<variant>")


def unreadable_bodies(bodies: DataFrame) -> DataFrame:
    """Batches whose body is not a JSON array."""
    return bodies.where(_items().isNull()).select("job", "batch_no", "body", F.lit("not a JSON array").alias("reason"))


def body_requests(bodies: DataFrame) -> DataFrame:
    """The requests in each body, ``pos`` from 0; those without a URL are left out."""
    items = bodies.select("job", "batch_no", F.posexplode(_items()).alias("pos", "item"))
    return items.select(
        "job", "batch_no", "pos", string_field(F.col("item"), "$.u").alias("u"), string_field(F.col("item"), "$.v").alias("v")
    ).where("u <> ''")


def undelivered_requests(deliveries: DataFrame, bodies: DataFrame) -> DataFrame:
    """Requests of ``bodies`` (see :func:`exhausted_bodies`) that no accepted batch of the same job
    holds, each URL of a job once, where it came first: ``job, u, v, batch_no, pos``."""
    accepted = body_requests(deliveries.where(F.col("status") == ACCEPTED)).select("job", "u").distinct()
    first = body_requests(bodies).groupBy("job", "u").agg(F.min(F.struct("batch_no", "pos", "v")).alias("first"))
    return first.join(accepted, ["job", "u"], "left_anti").select("job", "u", "first.v", "first.batch_no", "first.pos")
