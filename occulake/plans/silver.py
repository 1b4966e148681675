"""Silver layer: the location entity table and validated occupancy facts.

Locations are keyed by md5 of the cleaned name, classified by keyword rules
and kept only when their readings are good enough and their coordinates are
plausible. Facts are bronze readings joined to their location, with
capacity-based occupancy, utilisation and peak/period labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occulake.functions import parsing as P
from occulake.functions import rules as R
from occulake.functions.rounding import round_ratio
from occulake.operators.merge import materialize, write_table
from occulake.plans.bronze import bronze_table, by_place, read_bronze
from occulake.session import AS_OF_DEFAULT, TABLES_SETTING, checkpoint_root, prepare, work_dir
from occulake.sources.tables import read_raw_readings

LOCATION_COLUMNS = [
    "location_key", "location_name", "location_category", "pricing_tier", "estimated_capacity",
    "latitude", "longitude", "total_readings", "first_observed_at", "last_observed_at",
    "data_quality_score", "business_segment", "geographic_zone", "operational_status",
]

FACT_COLUMNS = [
    "occupancy_key", "location_key", "recorded_timestamp", "recorded_date", "recorded_hour",
    "day_of_week", "available_spaces", "total_capacity", "occupied_spaces",
    "utilization_percentage", "is_peak_hour", "time_period", "utilization_category",
    "operational_status",
]

# Bronze columns that locations and facts are made of.
SOURCE_COLUMNS = [
    "location", "recorded_timestamp", "available_spaces_int", "latitude_double", "longitude_double",
    "has_valid_timestamp", "has_valid_spaces", "has_valid_coordinates",
]

# Minimum mean validity score and plausible coordinate box of an entity.
MIN_ENTITY_SCORE = 0.8
LAT_RANGE = (50.0, 75.0)
LON_RANGE = (0.0, 30.0)
# Box of the city centre zone.
CENTER_LAT = (58.9, 59.0)
CENTER_LON = (5.7, 5.8)


def location_entities(bronze: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """One row per cleaned location name that passes the entity gate."""
    b = bronze.withColumn("loc", P.clean_name("location")).where(F.col("loc") != "")
    n = F.count(F.lit(1))
    agg = b.groupBy("loc").agg(
        F.min(F.trim("location")).alias("location_name"),
        F.avg("latitude_double").alias("latitude"),
        F.avg("longitude_double").alias("longitude"),
        n.alias("total_readings"),
        F.min("recorded_timestamp").alias("first_observed_at"),
        F.max("recorded_timestamp").alias("last_observed_at"),
        F.sum(F.col("has_valid_timestamp") + F.col("has_valid_spaces")
              + F.col("has_valid_coordinates")).alias("_flags"),
    )
    as_of_ts = F.to_timestamp(F.lit(as_of))
    loc = F.col("loc")
    out = agg.withColumns({
        "location_key": F.md5("loc"),
        "location_category": R.first_match(loc, R.SILVER_CATEGORY, R.SILVER_CATEGORY_DEFAULT),
        "pricing_tier": R.first_match(loc, R.SILVER_TIER, R.SILVER_TIER_DEFAULT),
        "estimated_capacity": R.first_match(loc, R.SILVER_CAPACITY, R.SILVER_CAPACITY_DEFAULT)
        .cast("int"),
        "data_quality_score": round_ratio(F.col("_flags"), F.col("total_readings") * 3, 2),
    })
    out = out.where(
        (F.col("data_quality_score") >= MIN_ENTITY_SCORE)
        & F.col("latitude").between(*LAT_RANGE)
        & F.col("longitude").between(*LON_RANGE)
    )
    cat, tier = F.col("location_category"), F.col("pricing_tier")
    out = out.withColumns({
        "business_segment": F.when((cat == "transport_hub") & (tier == "premium"), "high_traffic_premium")
        .when((cat == "city_center") & (tier == "premium"), "urban_premium")
        .when(cat == "residential", "neighborhood_standard")
        .otherwise("standard"),
        "geographic_zone": F.when(
            F.col("latitude").between(*CENTER_LAT) & F.col("longitude").between(*CENTER_LON),
            "city_center",
        ).otherwise("suburban"),
        "operational_status": F.when(
            F.col("last_observed_at") >= as_of_ts - F.expr("INTERVAL 7 DAYS"), "active"
        ).when(
            F.col("last_observed_at") >= as_of_ts - F.expr("INTERVAL 30 DAYS"), "inactive_recent"
        ).otherwise("inactive"),
    })
    return out.select(*LOCATION_COLUMNS)


def occupancy_facts(bronze: DataFrame, locations: DataFrame, placed: bool = False) -> DataFrame:
    """Validated occupancy facts, one row per occupancy key; with ``placed`` they are dealt out `by_place`.

    The location table is small (one row per place); the join lets the
    planner and adaptive execution broadcast it once its size is known.
    """
    b = bronze.select(P.clean_name("location").alias("loc"), "recorded_timestamp", "available_spaces_int")
    caps = locations.select("location_key", F.col("estimated_capacity").alias("total_capacity"))
    j = b.withColumn("location_key", F.md5("loc")).join(caps, "location_key", "inner").where(
        (F.col("available_spaces_int") >= 0)
        & (F.col("available_spaces_int") <= F.col("total_capacity"))
    ).drop("location_key")
    # Rows with the same cleaned location, time and free spaces are one fact. The
    # keys are made from what is left, so that no shuffle carries them.
    j = (by_place(j, "loc") if placed else j).distinct().withColumns({
        "location_key": F.md5("loc"),
        "occupancy_key": F.md5(F.concat(
            F.col("loc"), F.lit("_"), F.col("recorded_timestamp").cast("string"),
            F.lit("_"), F.col("available_spaces_int").cast("string"),
        )),
    })
    hour = F.hour("recorded_timestamp")
    occupied = F.greatest(F.lit(0), F.col("total_capacity") - F.col("available_spaces_int"))
    facts = j.select(
        "occupancy_key", "location_key", "recorded_timestamp",
        F.to_date("recorded_timestamp").alias("recorded_date"),
        hour.alias("recorded_hour"),
        P.iso_dow("recorded_timestamp").alias("day_of_week"),
        F.col("available_spaces_int").alias("available_spaces"),
        "total_capacity",
        occupied.alias("occupied_spaces"),
        round_ratio(occupied * 100, F.col("total_capacity"), 2, wide=False)
        .alias("utilization_percentage"),
        hour.isin(list(R.FACT_PEAK_HOURS)).alias("is_peak_hour"),
        R.hour_label(hour, R.FACT_PERIODS, R.FACT_PERIOD_DEFAULT).alias("time_period"),
    )
    u = F.col("utilization_percentage")
    peak = F.col("is_peak_hour")
    facts = facts.withColumns({
        "utilization_category": R.ladder(u, R.UTILIZATION_CATEGORY, R.UTILIZATION_CATEGORY_DEFAULT),
        "operational_status": F.when(peak & (u >= 85), "peak_constraint")
        .when(peak, "peak_available")
        .when(u >= 60, "off_peak_efficient")
        .otherwise("off_peak_available"),
    })
    return facts.select(*FACT_COLUMNS)


LOCATION_SCHEMA = T.StructType([
    T.StructField("location_key", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("location_category", T.StringType()),
    T.StructField("pricing_tier", T.StringType()),
    T.StructField("estimated_capacity", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("total_readings", T.LongType()),
    T.StructField("first_observed_at", T.TimestampType()),
    T.StructField("last_observed_at", T.TimestampType()),
    T.StructField("data_quality_score", T.DoubleType()),
    T.StructField("business_segment", T.StringType()),
    T.StructField("geographic_zone", T.StringType()),
    T.StructField("operational_status", T.StringType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("occupancy_key", T.StringType()),
    T.StructField("location_key", T.StringType()),
    T.StructField("recorded_timestamp", T.TimestampType()),
    T.StructField("recorded_hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("available_spaces", T.IntegerType()),
    T.StructField("total_capacity", T.IntegerType()),
    T.StructField("occupied_spaces", T.IntegerType()),
    T.StructField("utilization_percentage", T.DoubleType()),
    T.StructField("is_peak_hour", T.BooleanType()),
    T.StructField("time_period", T.StringType()),
    T.StructField("utilization_category", T.StringType()),
    T.StructField("operational_status", T.StringType()),
    T.StructField("recorded_date", T.DateType()),
])


def load_locations(spark: SparkSession, locations: DataFrame, target: str) -> None:
    """Replace the location table. A place that no longer passes the gate leaves it,
    as after a fresh load."""
    write_table(locations.select(*[f.name for f in LOCATION_SCHEMA.fields]), target)


def load_facts(spark: SparkSession, facts: DataFrame, target: str) -> None:
    """Replace the facts of all bronze readings. An upsert by key would leave the old
    fact beside a corrected one, and those of places that have left."""
    write_table(facts.select(*[f.name for f in FACT_SCHEMA.fields]), target, "recorded_date")


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOCATION_SCHEMA).parquet(path).select(*LOCATION_COLUMNS)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def silver_inputs(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT, also: Sequence[str] = ()):
    """Bronze, locations and facts for a report.

    If the session names a folder of refreshed tables (``TABLES_SETTING``), they
    are read from there as they are, and ``data_dir`` and ``as_of`` are not looked
    at; else they are built from the raw readings of ``data_dir``.
    """
    prepare(spark)
    root = spark.conf.get(TABLES_SETTING, None)
    if not root:
        return build_silver(spark, data_dir, as_of, also)
    return (read_bronze(spark, f"{root}/bronze_readings_load").select(*SOURCE_COLUMNS, *also),
            read_locations(spark, f"{root}/silver_locations"), read_facts(spark, f"{root}/silver_occupancy_facts"))


def build_silver(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT, also: Sequence[str] = ()):
    """Bronze, locations and facts over the raw readings of ``data_dir``.

    The bronze columns that locations and facts are made of, and those in
    ``also``, are written once to the shared checkpoint folder and read back, so
    both branches scan them instead of re-running the dedup shuffle; the small
    location table is checkpointed and reused by every join. Facts stay lazy.
    """
    prepare(spark)
    bronze = materialize(bronze_table(read_raw_readings(spark, data_dir)).select(*SOURCE_COLUMNS, *also), "bronze")
    checkpoint_root(spark)
    locations = location_entities(bronze, as_of).checkpoint(eager=True)
    facts = occupancy_facts(bronze, locations)
    return bronze, locations, facts


def silver_locations(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                     target: str | None = None) -> DataFrame:
    """Build the location entity table and write it."""
    _, locations, _ = build_silver(spark, data_dir, as_of)
    target = target or work_dir(spark, "silver_locations")
    load_locations(spark, locations, target)
    return read_locations(spark, target)


def silver_occupancy_facts(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                           target: str | None = None) -> DataFrame:
    """Build occupancy facts and write them, partitioned by date."""
    _, _, facts = build_silver(spark, data_dir, as_of)
    target = target or work_dir(spark, "silver_facts")
    load_facts(spark, facts, target)
    return read_facts(spark, target)
