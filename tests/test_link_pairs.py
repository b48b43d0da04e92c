"""The two-stream job gives the batch job's events, however its input is cut."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linkharvest.operators import edits
from linkharvest.streaming import link_pairs

#: what lands before each start of the job: parts of the notices and of the responses
CUTS = {"together": [("01", "01")], "notices ahead": [("01", ""), ("", "0"), ("1", "1")], "responses ahead": [("", "01"), ("0", ""), ("1", "")]}


def test_a_line_repeated_over_hours_gives_one_event(spark, scratch):
    """The notices and answers are made up. At first, empty files land."""
    at = lambda hour: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    page = "http://en.wiki.example/w/api.php?action=parse&page={}&prop=externallinks&format=json"
    channels = spark.createDataFrame([("#en.wikipedia", "million")], "channel string, tier string")
    for lines in ([], [("A", 0)], [("A", 5), ("B", 10)], [("A", 5), ("C", 10)]):
        notices = [(name, edits.ANNOUNCER, "#en.wikipedia", f"[[{name}]] M http://en.wiki.example/ * someone * (+5) more", at(hour)) for name, hour in lines]
        answers = [(page.format(name), at(hour + 0.1), '{"parse": {"externallinks": ["http://x.example/"]}}', None) for name, hour in lines]
        spark.createDataFrame(notices, "line_id string, sender string, channel string, line string, received_at timestamp").write.mode("append").parquet(f"{scratch}/notices")
        spark.createDataFrame(answers, "api_url string, fetched_at timestamp, body string, error string").write.mode("append").parquet(f"{scratch}/responses")
        link_pairs.run_link_event_stream(spark, f"{scratch}/notices", f"{scratch}/responses", channels, f"{scratch}/job")
    assert sorted(r["line_id"] for r in link_pairs.link_events_so_far(spark, f"{scratch}/job").collect()) == ["A", "B", "C"]
