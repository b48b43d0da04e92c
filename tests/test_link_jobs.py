"""Jobs that find more links to crawl, and lookups to make again; rows are made up unless they come
from the tables."""

import datetime as dt
import json

from helpers import rows_of
from pyspark.sql import functions as F
from linkharvest.operators import citations
from linkharvest.plans.tweets import archive_tweets, continue_archive
from linkharvest.sources.tables import read_table


def test_a_stopped_archive_is_continued(spark, sf001, scratch):
    messages, keys = read_table(spark, sf001, "topic_messages"), ["topic", "partition", "offset", "record_id"]
    first = continue_archive(spark, messages.where("timestamp < timestamp '2024-03-10 00:00:00'"), scratch + "/archive")
    second = continue_archive(spark, messages, scratch + "/archive")
    whole = archive_tweets(spark, messages, scratch + "/whole", 1_000_000_000, 43_200)
    assert rows_of(first.unionByName(second).select(*keys)) == rows_of(whole.select(*keys))
    assert not second.isEmpty() and continue_archive(spark, messages, scratch + "/archive").isEmpty()


def test_citations_through_archives(spark):
    links = ["http://A.test/x", "http://web.archive.example/web/2024/https://a.test/x?y", "http://archive.example/web/2024/", "http://archive.example/about", "no scheme"]
    rows = [("P", "e", "", "", "en", 1, links), ("Q", "e", "", "", "en", 2, links[:2]), ("P", "e", "", "", "en", 3, links[1:2])]
    events = spark.createDataFrame(rows, "article string, editor string, delta string, comment string, language string, now long, links array<string>")
    assert rows_of(citations.archived_citation_share(events)) == [("a.test", 2, 3, 2, 0.6)]
