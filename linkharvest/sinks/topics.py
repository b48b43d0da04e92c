"""Publishing messages to topics, keeping the ones that cannot be sent.

Messages are ``(topic, value)`` rows. They go out through ``sender``, a picklable callable
``sender(topic, value)`` that raises if a message isn't taken, or through Spark's Kafka sink with
``kafka_options``; with neither, every message counts as taken. Taken messages are appended to a
Parquet topic store partitioned by topic, the others to a dead-letter table, still tagged with their
topic and with the reason. Sending is at-least-once: a task that is lost sends its messages again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.session import cut_lineage

NULL_REASON = "null value or topic"
_OUTCOME = "topic string, value string, reason string"


def _send(sender):
    def attempt(topic, value):
        if topic is None or value is None:
            return NULL_REASON
        try:
            sender(topic, value)
        except Exception as fault:
            return f"{type(fault).__name__}: {fault}"

    def run(frames):
        for frame in frames:
            reasons = [attempt(t, v) for t, v in zip(frame["topic"], frame["value"])]
            yield frame.assign(reason=pd.Series(reasons, index=frame.index, dtype="object"))

    return run


def publish_messages(messages: DataFrame, topics_dir: str, dead_letter_dir: str, kafka_options: dict | None = None, sender=None) -> DataFrame:
    """Sends ``messages`` and returns those that were not taken: ``topic, value, reason``.

    Kafka's sink answers for a whole run only: if it fails, all messages are kept for replay.
    """
    spark = messages.sparkSession
    outcomes = messages.select("topic", F.col("value").cast("string").alias("value"))
    if sender:
        outcomes = outcomes.mapInPandas(_send(sender), _OUTCOME)
    else:
        outcomes = outcomes.withColumn("reason", F.when(F.col("value").isNull() | F.col("topic").isNull(), NULL_REASON))
    # written once, so that each message is sent once and both tables agree
    outcomes = cut_lineage(outcomes, spark, "sent_messages")
    if kafka_options:
        try:
            outcomes.where("reason is null").select("topic", "value").write.format("kafka").options(**kafka_options).save()
        except Exception as fault:
            outcomes = outcomes.withColumn("reason", F.coalesce("reason", F.lit(f"{type(fault).__name__}: {fault}"[:1000])))
    taken = outcomes.where("reason is null").select("topic", "value", F.current_timestamp().alias("timestamp"))
    taken.write.mode("append").partitionBy("topic").parquet(topics_dir)
    refused = outcomes.where("reason is not null")
    refused.write.mode("append").parquet(dead_letter_dir)
    return refused


def publish_until_taken(spark: SparkSession, messages: DataFrame, out_dir: str, sender_of_run, max_runs: int = 100) -> DataFrame:
    """Sends ``messages``, then in further runs those that the run before could not send.

    ``sender_of_run(k)`` is the sender of run ``k``, from 1. Returns the topic store: ``topic, value,
    timestamp, run``. Each run's refused messages stay in ``out_dir/dead_letter/run=k``, and their
    number per topic in ``out_dir/failures/run=k``. Messages without a topic or value are not sent
    again.
    """
    for run in range(1, max_runs + 1):
        refused = publish_messages(messages, f"{out_dir}/topics/run={run}", f"{out_dir}/dead_letter/run={run}", sender=sender_of_run(run))
        refused.groupBy("topic").agg(F.count("*").alias("n_failed")).write.parquet(f"{out_dir}/failures/run={run}")
        messages = refused.where(F.col("reason") != NULL_REASON)
        if messages.isEmpty():
            break
    return spark.read.parquet(f"{out_dir}/topics")
