"""Watches message sources for silences, whatever order their messages arrive in.

A source's times are kept as spans: stretches without a silence, each with its number of messages.
New messages form spans of their own, which are merged with those stored; so a late message shortens,
splits or removes a silence that was already reported, and none is ever too late. Two spans of a
source lie more than ``gap`` apart, which bounds their number by the time watched, however many
messages there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkharvest.session import prepare_session
from linkharvest.streaming.jobs import before_epoch, epochs, run_stream

_SPANS = "source string, first timestamp, last timestamp, n long"


def spans_of(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """``source, first, last, n`` of messages (``source, at``), not merged yet. Messages within one
    gap's length of the clock can't have a silence between them."""
    tick = F.floor(F.unix_micros("at") / (gap_seconds * 1_000_000))
    spans = messages.groupBy("source", tick.alias("tick")).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    return spans.drop("tick")


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Joins spans of a source that overlap or lie at most ``gap_seconds`` apart."""
    ordered = Window.partitionBy("source").orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.unix_micros("first") - F.unix_micros(reached) > gap_seconds * 1_000_000)
    numbered = spans.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("source", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("span")


def silences(spans: DataFrame) -> DataFrame:
    """``source, last_seen, resumed_at, n_before`` between merged spans; ``n_before`` counts the
    source's messages up to the silence."""
    ordered = Window.partitionBy("source").orderBy("first")
    return spans.select(
        "source", F.col("last").alias("last_seen"), F.lead("first").over(ordered).alias("resumed_at"), F.sum("n").over(ordered).alias("n_before")
    ).where("resumed_at is not null")


def run_outage_stream(
    messages: DataFrame, out_dir: str, gap_seconds: int = 120, trigger_once: bool = True, interval: str = "1 minute",
):
    """Watches a stream of messages (``source, at``).

    Each micro-batch stores the spans known by then, and as ``changes`` the silences that it adds to
    the report and those that it withdraws. Started again with the same ``out_dir``, the job continues.
    """
    spark = messages.sparkSession
    prepare_session(spark)

    def process(batch: DataFrame, epoch: int) -> None:
        before = before_epoch(spark, f"{out_dir}/spans", epoch, _SPANS)
        merged = merge_spans(before.unionByName(spans_of(batch, gap_seconds)), gap_seconds)
        merged.write.mode("overwrite").parquet(f"{out_dir}/spans/epoch={epoch}")
        now, then = silences(spark.read.parquet(f"{out_dir}/spans/epoch={epoch}")), silences(before)
        changes = now.exceptAll(then).withColumn("change", F.lit("reported")).unionByName(then.exceptAll(now).withColumn("change", F.lit("withdrawn")))
        changes.write.mode("overwrite").parquet(f"{out_dir}/changes/epoch={epoch}")

    return run_stream(messages.writeStream.foreachBatch(process), out_dir, trigger_once, interval)


def outage_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The silences known so far."""
    stored = epochs(spark, f"{out_dir}/spans", _SPANS)
    last = stored.agg(F.max("epoch")).first()[0]
    return silences(stored.where(F.col("epoch") == last).drop("epoch"))
