"""Citation statistics: the small hand-made log, and agreement with SQL over the real log."""

import pytest
from helpers import duck_rows, rows_of

from linkharvest.operators import citations as C
from linkharvest.plans import citations as P

EVENT_SCHEMA = "article string, editor string, delta string, comment string, language string, now long, links array<string>"


@pytest.fixture()
def events(spark):
    rows = [
        ("A", "en:Sam", "+1", "c", "en", 1704067200000, ["x", "y", "x"]),
        ("A", "en:Sam", "+1", "c", "en", 1704067200000, ["x", "y", "x"]),
        ("A", "de:Sam", "+1", "c", "de", 1704153600000, ["x"]),
        ("B", "en:Kim", "+1", "c", "en", 1704153600001, ["x"]),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_small_log_totals(events):
    assert C.edit_count(events).first().total == 3
    assert C.article_count(events).first().total == 2
    assert C.editor_count(events).first().total == 3
    assert C.language_count(events).first().total == 2
    assert C.citation_count(events).first().total == 4
    assert [r.day for r in C.active_days(events).collect()] == ["2024-01-01", "2024-01-02"]
    assert [tuple(r) for r in C.links_by_article_count(events).collect()] == [("x", 2), ("y", 1)]


def test_whitespace_split_empty_and_null_elements(spark):
    rows = [("A", "en:S", "", "", "en", 0, ["a  b\tc", "", None, " d "]), ("B", "en:S", "", "", "en", 0, [])]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert sorted(r.link for r in C.citations(ev).collect()) == ["a", "b", "c", "d"]


def test_timestamp_keeps_milliseconds(spark):
    ev = spark.createDataFrame([("A", "e", "", "", "en", 1704067200123, ["x"])], EVENT_SCHEMA)
    assert C.distinct_link_events(ev).first().timestamp == "2024-01-01T00:00:00.123Z"


def test_empty_log_gives_zero(spark):
    ev = spark.createDataFrame([], EVENT_SCHEMA)
    assert C.edit_count(ev).first().total == 0
    assert C.citation_count(ev).first().total == 0


def test_link_first_seen_counts_distinct_events(events):
    got = {r.link: r.n_edits for r in C.link_first_seen(events).collect()}
    assert got == {"x": 3, "y": 1}


def test_approx_top_matches_exact_on_small_log(events):
    got = [(r.rank, r.link, r.estimate) for r in C.approx_top_cited_links(events).collect()]
    assert got == [(1, "x", 2), (2, "y", 1)]


def test_language_summary(events):
    got = {r.language: (r.n_edits, r.n_articles, r.n_editors, r.n_links) for r in C.language_citation_summary(events).collect()}
    assert got == {"en": (2, 2, 2, 2), "de": (1, 1, 1, 1)}


def test_citation_statistics_writes_outputs(spark, events, scratch):
    from linkharvest.sinks.link_stats import write_link_stats

    row = write_link_stats(spark, events, scratch + "/stats").first()
    assert tuple(row) == (3, 2, 3, 2, 2, 4, 2)
    ranking = [r.value for r in spark.read.text(scratch + "/stats/links-by-article-count").collect()]
    assert sorted(ranking) == ["x\t2", "y\t1"]


ORACLES = [
    ("edit_count", P.EDIT_COUNT_SQL),
    ("article_count", P.ARTICLE_COUNT_SQL),
    ("editor_count", P.EDITOR_COUNT_SQL),
    ("language_count", P.LANGUAGE_COUNT_SQL),
    ("active_days", P.ACTIVE_DAYS_SQL),
    ("citations", P.CITATIONS_SQL),
    ("citation_count", P.CITATION_COUNT_SQL),
    ("links_by_article_count", P.LINKS_BY_ARTICLE_COUNT_SQL),
    ("classify_links", P.CLASSIFY_LINKS_SQL),
    ("crawl_counters", P.CRAWL_COUNTERS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_agrees_with_sql(spark, sf001, name, sql):
    got = rows_of(getattr(P, name)(spark, sf001))
    want = duck_rows(sql, sf001, ["link_events"])
    assert got == want


def test_ranking_order_matches_sql(spark, sf001):
    got = [tuple(r) for r in P.links_by_article_count(spark, sf001).collect()]
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW link_events AS SELECT * FROM read_parquet('{sf001}/link_events.parquet')")
    want = [tuple(r) for r in con.execute(P.LINKS_BY_ARTICLE_COUNT_SQL).fetchall()]
    assert got == want


def test_counter_series_fills_idle_windows_and_metrics(spark):
    import datetime as dt

    from linkharvest.operators.counters import counter_series

    t0 = dt.datetime(2024, 3, 1, 0, 1)
    ev = spark.createDataFrame(
        [("s", "lines", t0), ("s", "lines", t0 + dt.timedelta(minutes=2)), ("s", "lines", t0 + dt.timedelta(minutes=16))],
        "source string, metric string, at timestamp",
    )
    got = [(r.metric, r.total, r.line) for r in counter_series(ev, "fh", 300, ["lines", "invalid"]).orderBy("metric", "window_end").collect()]
    assert got == [
        ("invalid", 0, "fh.invalid 0 1709251500"),
        ("invalid", 0, "fh.invalid 0 1709251800"),
        ("invalid", 0, "fh.invalid 0 1709252100"),
        ("invalid", 0, "fh.invalid 0 1709252400"),
        ("lines", 2, "fh.lines 2 1709251500"),
        ("lines", 2, "fh.lines 2 1709251800"),
        ("lines", 2, "fh.lines 2 1709252100"),
        ("lines", 3, "fh.lines 3 1709252400"),
    ]
