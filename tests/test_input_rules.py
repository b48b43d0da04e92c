"""How single values of the inputs are judged: dates, links, JSON lines, feed encodings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkharvest.functions.text import json_object, sha1_urn, uuid_from_sha1
from linkharvest.operators.crawl import is_useful
from linkharvest.plans.frontier import all_crawl_requests, crawl_volume_hourly
from linkharvest.session import use_utc


def test_only_the_archive_itself_is_left_out(spark):
    cases = {
        "https://archive.example/x": False, "http://a.archive.example/x": False, "http://a.b.archive.example/": True,
        "http://web.archive.example/x": True, "http://archive.example": True, "ftp://a.example/": False,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "link string").select("link", is_useful().alias("u")).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_json_objects(spark):
    use_utc(spark)
    cases = {'{"a":1}\r': True, '{"a":1} trailing': False, '{"a":1,"a":2}': True, "[1]": False, '{"a":': False, "": False, None: False}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", json_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_record_ids_are_the_same_in_both_forms(spark):
    assert spark.range(1).select(uuid_from_sha1(F.lit("aé"))).first()[0] == sha1_urn("aé".encode())


def test_volume_counts_requests_with_a_url(spark, sf001):
    requests = all_crawl_requests(spark, sf001)
    assert requests.where("url is null or url = ''").isEmpty()
    assert crawl_volume_hourly(spark, sf001).agg(F.sum("n_requests")).first()[0] == requests.count()
