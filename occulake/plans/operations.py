"""Operations views: run health, the JSON run log, the file-landing log,
routing of landed objects, storage inventory and a generic daily metric.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occulake.functions import parsing as P
from occulake.functions import rules as R
from occulake.functions.rounding import round_ratio
from occulake.operators.merge import write_table
from occulake.session import prepare, work_dir
from occulake.sources.tables import RUN_EVENT, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


# --- run health --------------------------------------------------------------------

def run_health(files: DataFrame) -> DataFrame:
    agg = files.agg(
        F.count_if(F.col("status") == "running").alias("active_pipelines"),
        F.count_if(F.col("status") == "failed").alias("failed_pipelines"),
        F.count_if((F.col("status") == "completed") & F.col("success")).alias("successful_pipelines"),
    )
    total = F.col("failed_pipelines") + F.col("successful_pipelines")
    return agg.select(
        "active_pipelines", "failed_pipelines", "successful_pipelines",
        total.alias("total_executions"),
        F.when(total == 0, F.lit(100.0)).otherwise(F.col("successful_pipelines") * 100.0 / total)
        .alias("success_rate"),
    )


def run_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_health(_t(spark, data_dir, "stored_files"))


# --- run log -------------------------------------------------------------------------

EVENT_WITH_CORRUPT = T.StructType(RUN_EVENT.fields + [T.StructField("_corrupt", T.StringType())])


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse each line as one JSON object; ``_good`` marks lines that parsed."""
    p = F.from_json("line", EVENT_WITH_CORRUPT, {"columnNameOfCorruptRecord": "_corrupt"})
    parsed = lines.select("line", p.alias("e"))
    good = F.col("e").isNotNull() & F.col("e._corrupt").isNull()
    return parsed.select(
        "line", good.alias("_good"),
        F.col("e.type").alias("type"), F.col("e.pipeline_id").alias("pipeline_id"),
        F.col("e.status").alias("status"), F.col("e.message").alias("message"),
        P.iso_t_timestamp(F.col("e.timestamp")).alias("timestamp"),
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are empty or not a JSON object, kept aside for inspection."""
    return parse_events(lines).where(~F.col("_good")).select("line")


def log_summary(lines: DataFrame) -> DataFrame:
    ev = parse_events(lines)
    bad = ev.agg(F.count_if(~F.col("_good")).alias("bad_lines"))
    per = ev.where(F.col("_good")).groupBy("type", "pipeline_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status").isin("failed", "error")).alias("error_events"),
        F.max("timestamp").alias("last_event_at"),
    )
    # ``bad`` is a single row.
    return per.withColumn("_one", F.lit(1)).join(
        F.broadcast(bad.withColumn("_one", F.lit(1))), "_one").drop("_one")


def run_log_summary(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Summarise the run log; lines that cannot be read go to a table of their own."""
    lines = _t(spark, data_dir, "run_events")
    write_table(quarantined_lines(lines), quarantine or work_dir(spark, "unreadable-lines"))
    return log_summary(lines)


def tail(lines: DataFrame, n: int = 20, pipeline: str | None = None) -> DataFrame:
    """The ``n`` newest good events, newest first (ties by line text, descending)."""
    ev = parse_events(lines).where(F.col("_good") & F.col("timestamp").isNotNull())
    if pipeline is not None:
        ev = ev.where(F.col("pipeline_id") == F.lit(pipeline))
    order = [F.col("timestamp").desc(), F.col("line").desc()]
    top = ev.orderBy(*order).limit(n)
    # At most n rows remain.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "timestamp", "type", "pipeline_id", "status", "message",
    )


def log_tail(spark: SparkSession, data_dir: str, n: int = 20, pipeline: str | None = None) -> DataFrame:
    return tail(_t(spark, data_dir, "run_events"), n, pipeline)


# --- ingest log -------------------------------------------------------------------------

def ingest_totals(log: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("result.success"), F.lit(False))
    totals = log.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(ok).alias("successful_ingestions"),
        F.count_if(~ok).alias("failed_ingestions"),
    ).select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(None).cast("string").alias("value"),
                 F.col(m).alias("count"))
        for m in ("total_files", "successful_ingestions", "failed_ingestions")
    ])).alias("t")).select("t.*")
    formats = log.groupBy(
        F.coalesce(F.col("file_info.detected_format"), F.lit("unknown")).alias("value")
    ).agg(F.count(F.lit(1)).alias("count")).select(F.lit("format").alias("measure"), "value", "count")
    triggered = log.where(F.coalesce(F.col("result.processing.triggered"), F.lit(False))).groupBy(
        F.col("result.processing.pipeline").alias("value")
    ).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("pipeline_triggered").alias("measure"), "value", "count")
    return reduce(lambda a, b: a.unionByName(b), [totals, formats, triggered])


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_totals(_t(spark, data_dir, "ingest_log"))


# Pipeline routes by keyword in the lower-cased object key, first rule wins.
ROUTES = [
    (("parking", "occupancy"), "parking_data"),
    (("weather", "temperature", "precipitation"), "weather_data"),
    (("traffic", "congestion", "flow"), "traffic_data"),
]
# Reader format by lower-cased file extension.
FORMATS = {"csv": "csv", "json": "json", "parquet": "parquet", "parq": "parquet",
           "avro": "avro", "xlsx": "excel", "xls": "excel"}


def extension_of(key) -> object:
    """Lower-cased text after the last '.' of the last path part, or null."""
    name = F.element_at(F.split(key, "/"), -1)
    return F.when(name.contains("."), F.lower(F.element_at(F.split(name, r"\."), -1)))


def format_of(ext) -> object:
    expr = None
    for e, fmt in FORMATS.items():
        cond = ext == F.lit(e)
        expr = F.when(cond, F.lit(fmt)) if expr is None else expr.when(cond, F.lit(fmt))
    return expr


def route_files(log: DataFrame) -> DataFrame:
    fmt = format_of(extension_of(F.col("key")))
    out = log.select(
        "timestamp", "bucket", "key",
        R.first_match(F.lower(F.col("key")), ROUTES, None).alias("route"),
        fmt.alias("format"),
    )
    return out.withColumn("supported", F.col("format").isNotNull() & (F.col("format") != "excel"))


def ingest_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_files(_t(spark, data_dir, "ingest_log"))


# --- storage inventory ---------------------------------------------------------------------

def inventory(files: DataFrame) -> DataFrame:
    f = files.select(
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("folder"),
        "file_size", P.iso_created_at("created_at").alias("_created"),
    )
    per = f.groupBy("folder").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("file_size").alias("total_bytes"),
        F.max("_created").alias("newest_created_at"),
    )
    total = per.agg(
        F.lit("*").alias("folder"), F.sum("objects").alias("objects"),
        F.sum("total_bytes").alias("total_bytes"), F.max("newest_created_at").alias("newest_created_at"),
    )
    both = per.unionByName(total)
    return both.select(
        "folder", "objects", "total_bytes",
        round_ratio(F.col("total_bytes"), F.lit(1048576), 2).alias("size_mb"),
        round_ratio(F.col("total_bytes"), F.lit(1073741824), 2).alias("size_gb"),
        "newest_created_at",
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory(_t(spark, data_dir, "stored_files"))


# --- generic daily metric ----------------------------------------------------------------------

def daily_levels(feed: DataFrame) -> DataFrame:
    day = P.eu_date("dato")
    loc = P.clean_name("sted")
    value = P.int_text(F.trim(F.col("antall_ledige_plasser")))
    rows = feed.select(day.alias("day"), loc.alias("loc"), value.alias("value")).where(
        F.col("day").isNotNull() & F.col("loc").isNotNull() & (F.col("loc") != "")
        & F.col("value").isNotNull()
    )
    agg = rows.groupBy("day", "loc").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value"))
    # Level of the daily mean: above 100 High, above 50 Medium, else Low.
    level = F.when(F.col("avg_value") > 100, "High").when(F.col("avg_value") > 50, "Medium").otherwise("Low")
    return agg.withColumn("level", level)


def generic_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_levels(_t(spark, data_dir, "landed_feed"))
