"""Outputs that a later run replaces key by key; the logs and messages are made up."""

import pytest
from helpers import rows_of
from pyspark.sql import functions as F
from linkharvest.sinks import snapshots
from linkharvest.sinks.topics import publish_messages, publish_until_taken
from linkharvest.sources.tables import read_table


def test_all_snapshots_together_are_the_log(spark, sf001, scratch):
    events = read_table(spark, sf001, "link_events")
    snapshots.write_weekly_snapshots(events, scratch)
    assert rows_of(snapshots.read_weekly_snapshots(spark, scratch)) == rows_of(events)
    totals = snapshots.snapshot_totals(events).collect()
    assert {str(r["week"]) for r in totals} == set(snapshots.snapshot_paths(spark, scratch)) and all(r["week"].weekday() == 0 for r in totals)
    assert sum(r["n_events"] for r in totals) == events.count() and sum(r["n_distinct"] for r in totals) == events.distinct().count()


def test_a_run_replaces_its_weeks_alone(spark, scratch):
    week = 7 * 86_400_000
    log = lambda *times: spark.createDataFrame([("A", "e", "", "", None, t, ["x"]) for t in times], "article string, editor string, delta string, comment string, language string, now long, links array<string>")
    times = lambda: sorted(r["now"] for r in snapshots.read_weekly_snapshots(spark, scratch).collect())
    snapshots.write_weekly_snapshots(log(1, 2, week), scratch)
    snapshots.write_weekly_snapshots(log(3), scratch)
    snapshots.write_weekly_snapshots(log(), scratch)
    assert times() == [3, week]
    with pytest.raises(Exception):
        snapshots.write_weekly_snapshots(log(4).withColumn("article", F.raise_error(F.lit("made to fail"))), scratch)
    assert times() == [3, week]


def test_refused_messages_are_kept(spark, scratch):
    def refuse_odd(topic, value):
        if int(value) % 2:
            raise ConnectionError("no room")

    messages = spark.createDataFrame([("t", str(k)) for k in range(9)] + [("t", None), (None, "2")], "topic string, value string")
    publish_messages(messages, scratch + "/topics", scratch + "/dead", sender=refuse_odd)
    assert sorted(r["value"] for r in spark.read.parquet(scratch + "/topics").collect()) == ["0", "2", "4", "6", "8"]
    dead = {(r["topic"], r["value"]): r["reason"] for r in spark.read.parquet(scratch + "/dead").collect()}
    assert dead.pop(("t", None)) == dead.pop((None, "2")) == "null value or topic"
    assert dead == {("t", v): "ConnectionError: no room" for v in "1357"}


def test_a_failed_kafka_write_keeps_all(spark, scratch):
    messages = spark.createDataFrame([("t", "1"), ("t", "2")], "topic string, value string")
    publish_messages(messages, scratch + "/topics", scratch + "/dead", kafka_options={"kafka.bootstrap.servers": "none.invalid:1"})
    assert spark.read.parquet(scratch + "/dead").count() == 2


def test_messages_go_out_once_in_the_end(spark, scratch):
    def sender_of_run(run):
        def send(topic, value):
            if int(value) > run:
                raise ConnectionError("later")

        return send

    messages = spark.createDataFrame([("t", str(k)) for k in (1, 1, 2, 4, 4)] + [("t", None)], "topic string, value string")
    stored = publish_until_taken(spark, messages, scratch, sender_of_run)
    assert sorted((r["value"], r["run"]) for r in stored.collect()) == [("1", 1), ("1", 1), ("2", 2), ("4", 4), ("4", 4)]
    assert [r["n_failed"] for r in spark.read.parquet(scratch + "/failures").orderBy("run").collect()] == [4, 2, 2]
