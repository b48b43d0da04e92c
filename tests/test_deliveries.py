"""Crawl-batch deliveries and their log. All attempts, bodies and failures are made up for the tests."""

import datetime as dt
import hashlib
import os

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from linkharvest.functions.text import json_value
from linkharvest.operators import deliveries
from linkharvest.plans.deliveries import undelivered_request_replay
from linkharvest.sinks.delivery import DeliveryFailed, deliver_batches, read_receipts

LOG = "job string, batch_no long, attempt int, attempted_at timestamp, status int, error string, size int, body string"


def attempts(job, batch, statuses, body, day=1):
    at = dt.datetime(2024, 3, day, 23, 50)
    return [(job, batch, k + 1, at + dt.timedelta(minutes=5 * k), s, None, 2, body) for k, s in enumerate(statuses)]


def log(spark):
    lost = '[{"u": "http://a.test/"}, {"u": ""}, {"u": 5}, 7, {"u": "http://b.test/", "v": "w"}, {"u": "http://a.test/", "v": "x"}]'
    rows = attempts("x", 1, [500, None, 202, 503, 429], lost)
    rows += attempts("x", 2, [500] * 4, lost)  # stopped early
    rows += attempts("x", 3, [500] * 5 + [200], '[{"u": "http://b.test/"}]')  # taken late
    rows += attempts("x", 4, [500] * 5, '[{"u": "http://c.test/"}] x') + attempts("y", 1, [500] * 6, '[{"u": "http://b.test/", "v": null}]', day=2)
    return spark.createDataFrame([*rows, rows[0]], LOG)


def test_failures_and_replay(spark, scratch):
    table = log(spark)
    assert rows_of(deliveries.delivery_failures(table)) == [("x", dt.date(2024, 3, 2), 2, 10, 4, 2), ("y", dt.date(2024, 3, 3), 1, 6, 2, 2)]
    assert rows_of(deliveries.unreadable_bodies(deliveries.exhausted_bodies(table)).select("job", "batch_no")) == [("x", 4)]
    table.write.parquet(f"{scratch}/crawl_deliveries.parquet")
    assert rows_of(undelivered_request_replay(spark, scratch)) == [("x", "http://a.test/", None, 1, 0), ("y", "http://b.test/", None, 1, 0)]


def test_json_value_takes_one_value_alone(spark):
    texts = {'{"a":1}': True, ' [1]\n': True, '{"a":1} {"b":2}': False, '1] [2': False, '1} x': False, '1,2': False, '1,"x":2': False, "": False, '{"a":1,"a":2}': True, "[1": False}
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in table.select("t", json_value(F.col("t")).isNotNull()).collect()} == texts


def test_delivery_retries_and_reports(spark, scratch):
    def send(job, body):
        seen = os.path.join(scratch, hashlib.sha1(body.encode()).hexdigest())
        if job == "down" or not os.path.exists(seen):
            open(seen, "w").close()
            raise OSError("made-up failure")

    batches = spark.createDataFrame([("up", "0", 0, 1, "a"), ("up", "0", 1, 1, "b")], "job string, shard string, batch_no long, size int, body string")
    deliver_batches(spark, batches, f"{scratch}/up", sender=send, retry_wait=0)
    assert rows_of(read_receipts(spark, f"{scratch}/up").select("batch_id", "status", "attempts")) == [("up/0/0", "delivered", 2), ("up/0/1", "delivered", 2)]
    with pytest.raises(DeliveryFailed):
        deliver_batches(spark, batches.withColumn("job", F.lit("down")), f"{scratch}/down", sender=send, retry_wait=0)
    assert rows_of(read_receipts(spark, f"{scratch}/down").select("status", "attempts")) == [("failed", 3)] * 2
