"""Session helpers: table loading and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored under `base_dir`."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, shared by the whole cluster.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    a local-mode session with neither set gets a fresh temporary folder, which
    is then registered as its checkpoint dir.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared folder for one output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write `df` once as Parquet to a fresh folder under the shared folder
    and return it read back.

    Used where several later stages read the same intermediate rows: they
    then share one stored copy, and the lineage is cut so a lost executor
    re-reads files instead of recomputing the plan.  Unlike an eager
    ``checkpoint()`` of an unpersisted plan, which evaluates the plan once to
    count it and once more to write it, the plan runs a single time.  The
    shuffle files of that run are removed at its end, so disk use follows the
    largest step of a job and not their sum.  `options` go to the Parquet writer."""
    spark, location = df.sparkSession, new_location(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(location)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(location)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.driver.memory", "8g")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .getOrCreate())
