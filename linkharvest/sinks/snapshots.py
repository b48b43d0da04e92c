"""Weekly snapshots of the link log: gzip-compressed JSON lines at ``{week}/wiki-links.log.gz``."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.operators.citations import EVENT_COLUMNS
from linkharvest.operators.topics import link_event_json
from linkharvest.sinks import versions
from linkharvest.sources.logs import scan_link_log

LOG_NAME = "wiki-links.log.gz"


def week_of(millis: Column) -> Column:
    """The Monday (UTC) of the week that holds the time."""
    return F.to_date(F.date_trunc("week", F.timestamp_millis(millis)))


def write_weekly_snapshots(events: DataFrame, folder: str) -> None:
    """Writes each week of ``events`` as a snapshot, which replaces that week's earlier one.

    The events are dealt out by time, so a busy week is written by several tasks. Other weeks keep
    their snapshots; if the run fails, all do.
    """
    version = versions.new_version(folder)
    lines = events.repartitionByRange("now").select(week_of(F.col("now")).alias("week"), link_event_json(events).alias("value"))
    lines.write.mode("errorifexists").option("compression", "gzip").partitionBy("week").text(f"{version}/_written")
    system, inner = fs.FileSystem.from_uri(version)
    written = system.get_file_info(fs.FileSelector(f"{inner}/_written", recursive=True))
    weeks = set()
    for file in written:
        if file.is_file and file.base_name.endswith(".gz"):
            week = file.path.split("/week=")[1].split("/")[0]
            system.create_dir(f"{inner}/{week}/{LOG_NAME}", recursive=True)
            system.move(file.path, f"{inner}/{week}/{LOG_NAME}/{file.base_name}")
            weeks.add((week,))
    if weeks:
        versions.publish(events.sparkSession.createDataFrame(sorted(weeks), "week string"), version)


def snapshot_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """The current snapshot of each week, of which there are about fifty a year."""
    if not versions.published(folder):
        return {}
    rows = versions.current_keys(spark, folder).orderBy("week").collect()
    return {r["week"]: f"{folder}/version={r['version']}/{r['week']}/{LOG_NAME}" for r in rows}


def read_weekly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The link events of all current snapshots."""
    return scan_link_log(spark, list(snapshot_paths(spark, folder).values()))


def snapshot_totals(events: DataFrame) -> DataFrame:
    """Per week: events, events that differ in any column, and the first and last time."""
    copies = events.groupBy(week_of(F.col("now")).alias("week"), *EVENT_COLUMNS).agg(F.count("*").alias("copies"))
    return copies.groupBy("week").agg(
        F.sum("copies").alias("n_events"), F.count("*").alias("n_distinct"), F.min("now").alias("first_now"), F.max("now").alias("last_now")
    )
