"""Session helpers: a UTC session for local runs and a shared work folder for job outputs.

Every job in this package renders times in UTC, so the session time zone is pinned to UTC.
Jobs that write files (archives, logs, staged tables) write them below the folder the cluster
names in ``spark.checkpoint.dir``; only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOT: dict[str, str] = {}

#: Most bytes of rows that a Python worker gets at once; a longer single row comes alone.
ARROW_BYTES = 4 << 20


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "linkharvest") -> SparkSession:
    """A local session configured as the jobs expect: UTC, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day and hour boundaries of every job are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # an object that repeats a key is still an object
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged outputs.

    Taken from ``spark.checkpoint.dir``. A local session without the setting gets one temporary
    folder per process; a cluster session without it is an error, since a machine-local folder
    is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running file-writing jobs")
    # spark.checkpoint.dir is a core setting that cannot change once the context runs, so the
    # local fallback is remembered per application instead of being written back to the conf
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_WORK_ROOT:
        root = tempfile.mkdtemp(prefix="linkharvest-")
        _LOCAL_WORK_ROOT[key] = root
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return _LOCAL_WORK_ROOT[key]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, spark: SparkSession, name: str):
    """Write ``df`` as parquet to a fresh shared folder and read it back.

    Used where one intermediate feeds several outputs: the written table is computed once,
    survives executor loss, and replaces the lineage of every consumer.
    """
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor (once per application).

    The package folder is zipped on the driver and added with ``addPyFile``, which Spark
    distributes to executors; pandas UDFs and Arrow functions then import it there.
    """
    import zipfile

    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="linkharvest-pkg-")
    zip_path = os.path.join(zip_dir, "linkharvest.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("linkharvest", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(key)


def prepare_session(spark: SparkSession) -> None:
    """UTC session time zone, the package shipped to executors and Arrow batches bounded by their
    size, since rows may be whole files: called by every job."""
    use_utc(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))
    ship_package(spark)


def spread_for_python(df):
    """Spread ``df`` over the cluster's default parallelism before a Python stage when it has
    fewer partitions than that (small inputs scan as one split); large inputs pass unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
