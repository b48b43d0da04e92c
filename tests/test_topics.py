"""Topic jobs: routing, envelopes, and agreement with SQL over the sample topic."""

import datetime as dt

import pytest
from helpers import duck_rows, rows_of

from linkharvest.operators import topics as TP
from linkharvest.plans import tweets as P


def test_route_tagged_lines(spark):
    lines = [
        b" Wiki-IRC-Message:[[A]] x \t",
        b"Wiki-Links-Results:{\"a\": \"Wiki-Links-Results:\"}\r\n",
        b"untagged line",
        b"   ",
        b"Wiki-IRC-Message:\xff\xfe broken",
        "Wiki-IRC-Message:keep ".encode(),
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line binary")
    got = [(r.topic, r.value) for r in TP.route_tagged_lines(df).collect()]
    assert got == [
        ("wiki-irc", "[[A]] x"),
        ("wiki-links", '{"a": "Wiki-Links-Results:"}'),
        ("wiki-irc", "keep "),
    ]


ORACLES = [
    ("topic_replay_stats", P.TOPIC_REPLAY_STATS_SQL),
    ("daily_topic_logs", P.DAILY_TOPIC_LOGS_SQL),
    ("drop_replayed", P.DROP_REPLAYED_SQL),
    ("feed_stalls", P.FEED_STALLS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_agrees_with_sql(spark, sf001, name, sql):
    assert rows_of(getattr(P, name)(spark, sf001)) == duck_rows(sql, sf001, ["topic_messages"])
