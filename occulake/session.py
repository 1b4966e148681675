"""Session settings and the shared work folder.

All jobs interpret text times as UTC, so the session time zone is pinned to
UTC before any job runs. Jobs that persist tables or cut lineage write under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``); a local
session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

AS_OF_DEFAULT = "2025-12-01 00:00:00"

#: Session setting: the folder of a finished refresh, whose tables reports then read.
TABLES_SETTING = "occulake.tables.dir"


def build_session(master: str = "local[*]", app_name: str = "occulake",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (UTC text times)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; only a local session with none configured gets a
    fresh folder created here (a cluster must name a shared one).
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="occulake-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/work/{label}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"
