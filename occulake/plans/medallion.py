"""Medallion refresh: bronze, audit, silver and gold written in order.

Each layer reads the tables the earlier layers wrote, not the lazy chain. A
refresh stops at the first failing layer and leaves earlier tables as they are;
the next one with the same root goes on at that layer. A log under the root
says which layers a refresh has written. After a finished refresh the next one
loads the readings that have landed since.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.operators.merge import append, table_exists, write_table
from occulake.plans import bronze as B
from occulake.plans import gold as G
from occulake.plans import silver as S
from occulake.session import AS_OF_DEFAULT, prepare, work_dir
from occulake.sources.tables import read_raw_readings

LAYERS = [
    "bronze_readings_load", "bronze_quality_audit", "silver_locations", "silver_occupancy_facts",
    "gold_performance_report", "gold_dashboard_metrics",
]

LOG_SCHEMA = "started string, layer string"


def _progress(spark: SparkSession, log: str) -> tuple[str, set[str]]:
    """Start time and written layers of the refresh to go on with: the last one
    if it was interrupted, else a new one."""
    if table_exists(spark, log):
        steps = spark.read.schema(LOG_SCHEMA).parquet(log)
        last = steps.agg(F.max("started")).first()[0]
        done = {r["layer"] for r in steps.where(F.col("started") == last).collect()}
        if last and done != set(LAYERS):
            return last, done
    return datetime.now(timezone.utc).isoformat(), set()


def refresh(spark: SparkSession, data_dir: str, root: str, as_of: str = AS_OF_DEFAULT,
            dashboard_as_of: str = G.DASHBOARD_AS_OF) -> DataFrame:
    """Write every layer under ``root``; return (table_name, rows) per table."""
    prepare(spark)
    path = {name: f"{root}/{name}" for name in LAYERS}

    def bronze():
        B.load_bronze(spark, read_raw_readings(spark, data_dir), path["bronze_readings_load"])

    def audit():
        write_table(B.quality_audit(read_raw_readings(spark, data_dir), as_of), path["bronze_quality_audit"])

    def locations():
        bronze_t = B.read_bronze(spark, path["bronze_readings_load"])
        S.load_locations(spark, S.location_entities(bronze_t, as_of), path["silver_locations"])

    def facts():
        bronze_t = B.read_bronze(spark, path["bronze_readings_load"])
        locs = S.read_locations(spark, path["silver_locations"])
        S.load_facts(spark, S.occupancy_facts(bronze_t, locs), path["silver_occupancy_facts"])

    def report():
        locs = S.read_locations(spark, path["silver_locations"])
        f = S.read_facts(spark, path["silver_occupancy_facts"])
        write_table(G.performance_report(f, locs), path["gold_performance_report"])

    def dashboard():
        locs = S.read_locations(spark, path["silver_locations"])
        f = S.read_facts(spark, path["silver_occupancy_facts"])
        write_table(G.dashboard_metrics(f, locs, dashboard_as_of), path["gold_dashboard_metrics"])

    steps = dict(zip(LAYERS, [bronze, audit, locations, facts, report, dashboard]))
    log = f"{root}/refresh_log"
    started, done = _progress(spark, log)
    for name in LAYERS:
        if name not in done:
            steps[name]()
            append(spark.createDataFrame([(started, name)], LOG_SCHEMA), log)
    counts = [
        spark.read.parquet(path[name]).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in LAYERS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def medallion_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                      as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return refresh(spark, data_dir, root or work_dir(spark, "medallion"), as_of)
