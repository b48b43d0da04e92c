"""Folders of outputs that can be replaced, one key at a time, without deleting or renaming anything.

Each run writes a version of its own, with a table of the keys that it covers, and publishes it by
one marker file. A key's current output is that of the newest published version with the key. So
readers see a run's whole output or none of it, a run that fails changes nothing, and earlier
versions stay readable until someone removes them.

Versions are folders named ``version=...``, so Spark reads several at once with a column ``version``.
"""

from __future__ import annotations

import time
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARK, _KEYS = "_PUBLISHED", "_keys"


def new_version(folder: str) -> str:
    """The path of a version that no other run has; versions sort by the time they were begun."""
    return f"{folder}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(keys: DataFrame, version: str) -> None:
    """Makes ``version`` the current one of each of its ``keys``; to be called when all is written."""
    keys.distinct().write.mode("errorifexists").parquet(f"{version}/{_KEYS}")
    system, inner = fs.FileSystem.from_uri(version)
    with system.open_output_stream(f"{inner}/{_MARK}"):
        pass


def published(folder: str) -> list[str]:
    """Paths of the published versions, oldest first."""
    system, inner = fs.FileSystem.from_uri(folder)
    found = system.get_file_info(fs.FileSelector(inner, allow_not_found=True))
    names = sorted(info.base_name for info in found if info.base_name.startswith("version="))
    marks = system.get_file_info([f"{inner}/{name}/{_MARK}" for name in names])
    return [f"{folder}/{name}" for name, mark in zip(names, marks) if mark.type != fs.FileType.NotFound]


def current_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each key with the name of its current ``version``; something must have been published."""
    tables = spark.read.parquet(*[f"{v}/{_KEYS}" for v in published(folder)])
    version = F.regexp_extract(F.col("_metadata.file_path"), "version=([0-9a-f-]+)", 1)
    return tables.select("*", version.alias("version")).groupBy(*tables.columns).agg(F.max("version").alias("version"))
