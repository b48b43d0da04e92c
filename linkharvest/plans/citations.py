"""Citation statistics jobs over the saved link-event log.

Each public function takes ``(spark, data_dir)`` and reads ``link_events`` from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkharvest.operators import citations as C
from linkharvest.operators import crawl
from linkharvest.session import prepare_session, work_dir
from linkharvest.sinks import snapshots
from linkharvest.sinks.link_stats import write_link_stats
from linkharvest.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "link_events")


def distinct_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link log without whole-record duplicates, time rendered as ISO text."""
    return C.distinct_link_events(_events(spark, data_dir))


def edit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct link events."""
    return C.edit_count(_events(spark, data_dir))


def article_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct cited article titles."""
    return C.article_count(_events(spark, data_dir))


def editor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct language-qualified editors."""
    return C.editor_count(_events(spark, data_dir))


def language_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct languages with citing edits."""
    return C.language_count(_events(spark, data_dir))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct UTC days with citing edits, ascending."""
    return C.active_days(_events(spark, data_dir))


def citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(timestamp, article, link)`` citations."""
    return C.citations(_events(spark, data_dir))


def citation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct citations."""
    return C.citation_count(_events(spark, data_dir))


def links_by_article_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct citing articles per link, most cited first (the flagship ranking)."""
    return C.links_by_article_count(_events(spark, data_dir))


def citation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly statistics job: writes its seven outputs to a fresh folder in the shared work
    area and returns their totals as one row."""
    return write_link_stats(spark, _events(spark, data_dir), work_dir(spark, "citation_statistics"))


def language_citation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: citing edits, articles, editors and distinct links."""
    return C.language_citation_summary(_events(spark, data_dir))


def link_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last citation time and citing-edit count per link."""
    return C.link_first_seen(_events(spark, data_dir))


def cited_host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts of cited links ranked by distinct citing articles."""
    return C.cited_host_ranking(_events(spark, data_dir))


def approx_distinct_links_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day sketch estimates of distinct cited links and articles."""
    return C.approx_distinct_links_daily(_events(spark, data_dir))


def approx_top_cited_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 links by distinct citing articles, computed over hashes."""
    return C.approx_top_cited_links(_events(spark, data_dir))


def classify_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every event row, marked useful or not."""
    return crawl.classify_links(_events(spark, data_dir)).drop("language")


def link_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Useful links as crawl requests with the citing article as referrer."""
    return crawl.link_crawl_requests(_events(spark, data_dir))


def crawl_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduler totals: fetched, discarded and scheduled links."""
    return crawl.crawl_counters(crawl.classify_links(_events(spark, data_dir)))


def archived_citation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each site is cited through web-archive copies instead of directly."""
    return C.archived_citation_share(_events(spark, data_dir))


def weekly_link_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts the log into weekly snapshots, and counts the events of each as read back."""
    folder = work_dir(spark, "weekly_link_snapshots")
    snapshots.write_weekly_snapshots(_events(spark, data_dir), folder)
    return snapshots.snapshot_totals(snapshots.read_weekly_snapshots(spark, folder))


# DuckDB statements of the same results, over the table registered as a view named link_events.
# White space is what Python's str.split() splits on.
_PIECES_SQL = r"""
    SELECT now, article, language, link FROM (
        SELECT now, article, language,
               unnest(regexp_split_to_array(element, '[\s\x0b\x1c-\x1f\x85\p{Z}]+')) AS link
        FROM (SELECT now, article, language, unnest(links) AS element FROM link_events)
    ) WHERE link <> ''
"""

EDIT_COUNT_SQL = """
SELECT count(*)::BIGINT AS total
FROM (SELECT DISTINCT article, editor, delta, comment, language, now, links FROM link_events)
"""

ARTICLE_COUNT_SQL = "SELECT count(DISTINCT article)::BIGINT AS total FROM link_events"

EDITOR_COUNT_SQL = "SELECT count(DISTINCT editor)::BIGINT AS total FROM link_events"

LANGUAGE_COUNT_SQL = "SELECT count(DISTINCT language)::BIGINT AS total FROM link_events"

ACTIVE_DAYS_SQL = """
SELECT DISTINCT strftime(make_timestamp(now * 1000), '%Y-%m-%d') AS day FROM link_events ORDER BY day
"""

CITATIONS_SQL = f"""
SELECT DISTINCT strftime(make_timestamp(now * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS timestamp, article, link
FROM ({_PIECES_SQL})
"""

CITATION_COUNT_SQL = f"SELECT count(timestamp)::BIGINT AS total FROM ({CITATIONS_SQL})"

LINKS_BY_ARTICLE_COUNT_SQL = f"""
SELECT link, count(DISTINCT article)::BIGINT AS num_articles
FROM ({_PIECES_SQL})
GROUP BY link
ORDER BY num_articles DESC, link
"""

CLASSIFY_LINKS_SQL = """
SELECT article, now, CAST(i - 1 AS INTEGER) AS pos, link,
       coalesce((starts_with(link, 'http://') OR starts_with(link, 'https://'))
                AND target NOT LIKE 'archive.example/%' AND target NOT LIKE '_.archive.example/%', false) AS useful
FROM (SELECT article, now, i, links[i] AS link, substr(links[i], strpos(links[i], '://') + 3) AS target
      FROM (SELECT article, now, links, unnest(generate_series(1, len(links))) AS i FROM link_events))
"""

CRAWL_COUNTERS_SQL = f"""
SELECT count_if(useful)::BIGINT AS fetched, count_if(NOT useful)::BIGINT AS discarded,
       count_if(useful)::BIGINT AS scheduled
FROM ({CLASSIFY_LINKS_SQL})
"""
