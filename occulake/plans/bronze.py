"""Bronze layer: landed readings typed, flagged, gated and keyed.

Raw text stays as received next to its typed twin; a 0/1 flag says whether
each twin parsed. The gate keeps rows with a valid reading time, integer free
spaces and a location. Re-deliveries and corrections collapse to one row per
merge key (location + reading minute): the latest landing wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occulake.functions import parsing as P
from occulake.functions import rules as R
from occulake.functions.rounding import round_ratio
from occulake.operators.latest import latest_per_key
from occulake.operators.merge import record, upsert
from occulake.session import AS_OF_DEFAULT, prepare, work_dir
from occulake.sources.tables import read_raw_readings

BRONZE_COLUMNS = [
    "merge_key", "location", "latitude", "longitude", "available_spaces", "timestamp",
    "recorded_timestamp", "recorded_date", "available_spaces_int", "latitude_double",
    "longitude_double", "has_valid_timestamp", "has_valid_spaces", "has_valid_coordinates",
    "ingestion_timestamp", "pipeline_run_id",
]

BRONZE_SCHEMA = T.StructType([
    T.StructField("merge_key", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("available_spaces", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("recorded_timestamp", T.TimestampType()),
    T.StructField("available_spaces_int", T.IntegerType()),
    T.StructField("latitude_double", T.DoubleType()),
    T.StructField("longitude_double", T.DoubleType()),
    T.StructField("has_valid_timestamp", T.IntegerType()),
    T.StructField("has_valid_spaces", T.IntegerType()),
    T.StructField("has_valid_coordinates", T.IntegerType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("pipeline_run_id", T.StringType()),
    T.StructField("recorded_date", T.DateType()),
])

# Tie order when one merge key arrives more than once: latest landing first,
# then the remaining fields so the pick never depends on arrival order.
DEDUP_ORDER = [
    "ingestion_timestamp", "available_spaces_int", "timestamp", "latitude", "longitude",
    "pipeline_run_id", "data_source", "date", "time", "available_spaces",
]


def typed_readings(raw: DataFrame) -> DataFrame:
    """Every raw row with typed twins, validity flags and its merge key."""
    ts = P.reading_timestamp("timestamp")
    spaces = P.int_text("available_spaces")
    lat = P.decimal_text("latitude")
    lon = P.decimal_text("longitude")
    typed = raw.select(
        *raw.columns,
        ts.alias("recorded_timestamp"),
        spaces.alias("available_spaces_int"),
        lat.alias("latitude_double"),
        lon.alias("longitude_double"),
    )
    return typed.withColumns({
        "recorded_date": F.to_date("recorded_timestamp"),
        "has_valid_timestamp": F.when(F.col("recorded_timestamp").isNotNull(), 1).otherwise(0),
        "has_valid_spaces": F.when(F.col("available_spaces_int").isNotNull(), 1).otherwise(0),
        "has_valid_coordinates": F.when(
            F.col("latitude_double").isNotNull() & F.col("longitude_double").isNotNull(), 1
        ).otherwise(0),
        "merge_key": F.concat(F.col("location"), F.lit("_"), F.when(
            F.col("recorded_timestamp").isNotNull(), P.reading_minute_key("timestamp"))),
    })


def gate(typed: DataFrame) -> DataFrame:
    """Bronze quality gate: valid time, integer spaces, location present."""
    return typed.where(
        (F.col("has_valid_timestamp") == 1)
        & (F.col("has_valid_spaces") == 1)
        & F.col("location").isNotNull()
    )


def dedup_by_merge_key(gated: DataFrame) -> DataFrame:
    return latest_per_key(gated, ["merge_key"], DEDUP_ORDER)


#: Parts that the places of a date are dealt out to, and so the files it gets at most.
PARTS = 16
PART = ["recorded_date", "_places"]


def by_place(readings: DataFrame, place: str = "location") -> DataFrame:
    """Readings with those of a place and date in one task, for a dedup and a write by
    date that need no further shuffle. Grouping has to name the columns ``PART``."""
    return readings.withColumns({
        "recorded_date": F.to_date("recorded_timestamp"), "_places": F.pmod(F.hash(place), F.lit(PARTS)),
    }).repartition(*PART)


def with_merge_key(readings: DataFrame) -> DataFrame:
    return readings.withColumn("merge_key", F.concat(F.col("location"), F.lit("_"), P.reading_minute_key("timestamp")))


def bronze_table(raw: DataFrame, since: Column | None = None, until: Column | None = None, placed: bool = False) -> DataFrame:
    """Gated, deduplicated bronze rows (lazy).

    ``since`` and ``until`` leave out readings of earlier and later minutes before
    the dedup. A merge key lies in one minute, so the rows of the others stay the
    same; the first and last minute are kept whole. With ``placed`` the rows are
    dealt out `by_place`.

    Only what the gate and the pick need is derived before the dedup (time,
    free spaces, merge key); the other typed twins and flags are derived from
    the surviving rows, so the shuffle carries the raw text and two typed
    keys instead of every derived column.
    """
    keyed = keyed_readings(raw)
    minute = F.date_trunc("minute", "recorded_timestamp")
    if since is not None:
        keyed = keyed.where(minute >= F.date_trunc("minute", since))
    if until is not None:
        keyed = keyed.where(minute <= until)
    if placed:  # the key is made again after the shuffle, which so does not carry it
        return with_twins(latest_per_key(with_merge_key(by_place(keyed.drop("merge_key"))), [*PART, "merge_key"], DEDUP_ORDER))
    return with_twins(dedup_by_merge_key(keyed))


def keyed_readings(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the gate, with what the dedup needs."""
    return with_merge_key(raw.select(
        *raw.columns,
        P.reading_timestamp("timestamp").alias("recorded_timestamp"),
        P.int_text("available_spaces").alias("available_spaces_int"),
    ).where(
        F.col("recorded_timestamp").isNotNull() & F.col("available_spaces_int").isNotNull()
        & F.col("location").isNotNull()
    ))


def with_twins(picked: DataFrame) -> DataFrame:
    """Bronze rows of the readings that the dedup has picked."""
    lat, lon = P.decimal_text("latitude"), P.decimal_text("longitude")
    out = picked.withColumns({
        "recorded_date": F.to_date("recorded_timestamp"),
        "latitude_double": lat,
        "longitude_double": lon,
        "has_valid_timestamp": F.lit(1),
        "has_valid_spaces": F.lit(1),
        "has_valid_coordinates": F.when(lat.isNotNull() & lon.isNotNull(), 1).otherwise(0),
    })
    return out.select(*BRONZE_COLUMNS)


def load_bronze(spark: SparkSession, raw: DataFrame, target: str) -> None:
    """Upsert the bronze rows of ``raw`` into ``target`` by merge key.

    Partitioned by reading date; only the dates present in ``raw`` are
    rewritten. New and stored rows of a key compete by the same order as rows of
    one load, so landings may be loaded in any order and more than once.
    """
    columns = [f.name for f in BRONZE_SCHEMA.fields]
    upsert(spark, target, bronze_table(raw).select(*columns), ["merge_key"], partition_by="recorded_date",
           order=[c for c in DEDUP_ORDER if c in columns])


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)


def bronze_readings_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land raw readings as the bronze table and return the written table."""
    prepare(spark)
    target = target or work_dir(spark, "bronze_readings")
    load_bronze(spark, read_raw_readings(spark, data_dir), target)
    return read_bronze(spark, target)


# --- audit -----------------------------------------------------------------

def quality_audit(raw: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """One audit row over every raw row, before the gate and before dedup."""
    t = typed_readings(raw)
    as_of_ts = F.to_timestamp(F.lit(as_of))
    n = F.count(F.lit(1))
    agg = t.agg(
        n.alias("total_records_received"),
        F.count_distinct("merge_key").alias("unique_records"),
        F.sum("has_valid_timestamp").cast("long").alias("valid_timestamp_records"),
        F.sum("has_valid_spaces").cast("long").alias("valid_spaces_records"),
        F.sum("has_valid_coordinates").cast("long").alias("valid_coordinates_records"),
        F.avg("available_spaces_int").alias("avg_spaces"),
        F.stddev_samp("available_spaces_int").alias("std_spaces"),
        F.min("available_spaces_int").alias("min_spaces"),
        F.max("available_spaces_int").alias("max_spaces"),
        F.count_if((F.col("latitude_double") < 50) | (F.col("latitude_double") > 75))
        .alias("invalid_latitude_count"),
        F.count_if((F.col("longitude_double") < 0) | (F.col("longitude_double") > 30))
        .alias("invalid_longitude_count"),
        F.count_if(F.col("recorded_timestamp") < as_of_ts - F.expr("INTERVAL 30 DAYS"))
        .alias("old_timestamp_count"),
        F.count_if(F.col("recorded_timestamp") > as_of_ts + F.expr("INTERVAL 1 HOUR"))
        .alias("future_timestamp_count"),
    )
    # A second distinct count in one aggregate would repeat every row; these are two rows.
    agg = agg.crossJoin(raw.agg(F.count_distinct("location").alias("unique_locations")))
    rows = F.col("total_records_received")
    score = round_ratio(
        F.col("valid_timestamp_records") * 40 + F.col("valid_spaces_records") * 40
        + F.col("valid_coordinates_records") * 20,
        rows, 2,
    )
    out = agg.withColumns({
        "timestamp_completeness_pct": round_ratio(F.col("valid_timestamp_records") * 100, rows, 2),
        "spaces_completeness_pct": round_ratio(F.col("valid_spaces_records") * 100, rows, 2),
        "coordinates_completeness_pct": round_ratio(F.col("valid_coordinates_records") * 100, rows, 2),
        "overall_quality_score": score,
    })
    out = out.withColumns({
        "quality_rating": R.ladder("overall_quality_score", R.QUALITY_RATING, R.QUALITY_RATING_DEFAULT),
        "anomaly_status": F.when(
            (F.col("invalid_latitude_count") > 0) | (F.col("invalid_longitude_count") > 0),
            F.lit("Geographic Anomalies"),
        ).when(
            (F.col("old_timestamp_count") > 0) | (F.col("future_timestamp_count") > 0),
            F.lit("Temporal Anomalies"),
        ).otherwise(F.lit("Normal")),
    })
    return out.select(
        "total_records_received", "unique_records", "unique_locations",
        "valid_timestamp_records", "valid_spaces_records", "valid_coordinates_records",
        "timestamp_completeness_pct", "spaces_completeness_pct", "coordinates_completeness_pct",
        "overall_quality_score", "avg_spaces", "std_spaces", "min_spaces", "max_spaces",
        "invalid_latitude_count", "invalid_longitude_count", "old_timestamp_count",
        "future_timestamp_count", "quality_rating", "anomaly_status",
    )


def bronze_quality_audit(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                         audit_table: str | None = None) -> DataFrame:
    """Compute the load audit row and append it to the audit table."""
    prepare(spark)
    audit_table = audit_table or work_dir(spark, "bronze_audit")
    return record(quality_audit(read_raw_readings(spark, data_dir), as_of), audit_table)
