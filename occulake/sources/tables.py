"""Explicit schemas and readers for the landed input tables.

Raw feeds are read with the schema they are documented to have; nothing is
inferred. Readers return lazy DataFrames, so column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The ten text fields of a landed reading, in feed order.
RAW_READING_FIELDS = [
    "date", "time", "location", "latitude", "longitude", "available_spaces",
    "timestamp", "data_source", "ingestion_timestamp", "pipeline_run_id",
]
RAW_READINGS = _schema(*[(n, S) for n in RAW_READING_FIELDS])

DELTA_BATCHES = _schema(
    ("merge_key", S), ("date", S), ("time", S), ("location", S), ("latitude", D),
    ("longitude", D), ("available_spaces", I), ("timestamp", S), ("data_source", S),
    ("ingestion_timestamp", S), ("pipeline_run_id", S), ("total_spaces", I),
    ("current_occupancy", I), ("utilization_rate", D), ("partition_date", DT),
)

AVAILABILITY_SNAPSHOTS = _schema(
    ("parking_house_name", S), ("location", S), ("available_spaces", I), ("total_spaces", I),
    ("last_updated", TS), ("data_source", S), ("ingestion_timestamp", TS), ("pipeline_run_id", S),
)

# Source-named feed export: date, clock time, place, coordinates, free spaces.
LANDED_FEED = _schema(
    ("dato", S), ("klokkeslett", S), ("sted", S), ("latitude", S), ("longitude", S),
    ("antall_ledige_plasser", S),
)

FILE_INFO = _schema(
    ("filename", S), ("size", L), ("extension", S), ("detected_format", S),
    ("estimated_rows", L), ("schema_hint", S), ("content_preview", S), ("pipeline_hint", S),
)
INGEST_RESULT = _schema(
    ("success", B), ("message", S), ("processing", _schema(("triggered", B), ("pipeline", S))),
)
INGEST_LOG = _schema(
    ("timestamp", D), ("bucket", S), ("key", S), ("file_info", FILE_INFO), ("result", INGEST_RESULT),
)

RUN_EVENTS = _schema(("line", S))
# Fields of one run event JSON line.
RUN_EVENT = _schema(
    ("type", S), ("pipeline_id", S), ("status", S), ("tests_passed", B),
    ("failed_count", L), ("message", S), ("timestamp", S),
)

STORED_FILES = _schema(
    ("file_path", S), ("file_size", L), ("created_at", S), ("status", S),
    ("pipeline_name", S), ("success", B),
)

RETENTION_POLICIES = _schema(
    ("data_type", S), ("retention_days", I), ("enabled", B), ("description", S),
    ("created_at", TS), ("updated_at", TS),
)

CLEANUP_AUDIT = _schema(
    ("id", L), ("data_type", S), ("cleanup_type", S), ("records_deleted", I),
    ("space_freed_bytes", L), ("executed_at", TS), ("executed_by", S),
)

# Parking type, zone and hourly price per place name.
LOCATION_TARIFFS = _schema(("location", S), ("parking_type", S), ("parking_zone", S), ("price_per_hour", D))

SCHEMAS: dict[str, T.StructType] = {
    "raw_readings": RAW_READINGS,
    "delta_batches": DELTA_BATCHES,
    "availability_snapshots": AVAILABILITY_SNAPSHOTS,
    "landed_feed": LANDED_FEED,
    "ingest_log": INGEST_LOG,
    "run_events": RUN_EVENTS,
    "stored_files": STORED_FILES,
    "retention_policies": RETENTION_POLICIES,
    "cleanup_audit": CLEANUP_AUDIT,
}

# The input tables quality and profiling jobs look at, in a fixed order.
INPUT_TABLES = list(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_raw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed readings."""
    return read_table(spark, base_dir, "raw_readings")


def read_location_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What parking costs per hour, by place name."""
    return spark.read.schema(LOCATION_TARIFFS).parquet(table_path(base_dir, "location_tariffs"))


def read_as_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table with the columns that its files really have, for jobs
    that judge the table itself."""
    return spark.read.parquet(table_path(base_dir, name))
