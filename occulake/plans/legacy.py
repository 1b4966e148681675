"""Legacy staging → daily metrics → location dimension.

The older model generation keeps every raw row (no gate, no dedup), numbers
the rows with a dense global surrogate id, and derives capacity, occupancy,
rate, peak flag, status and period from keyword and threshold rules. Reports
and tiles of the operations dashboard read this staging table.

Means of the unrounded rate 100 * occupancy / capacity are taken exactly:
every capacity divides ``RATE_BASE`` (the least common multiple of the rule
capacities), so ``occupancy * RATE_BASE / capacity`` is an integer and a mean
is an exact ratio of integer sums.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.functions import rules as R
from occulake.functions.rounding import round_ratio, units
from occulake.operators.merge import write_table
from occulake.operators.numbering import dense_ids
from occulake.plans import gold as G
from occulake.session import prepare, work_dir
from occulake.sources.tables import read_raw_readings

RATE_BASE = reduce(
    math.lcm, [c for _, c in R.LEGACY_CAPACITY] + [R.LEGACY_CAPACITY_DEFAULT]
)

STAGING_COLUMNS = [
    "parking_record_id", "parking_location", "recorded_at", "recorded_date", "recorded_hour",
    "total_capacity", "available_spaces", "current_occupancy", "utilization_rate", "is_peak_hour",
    "location_type", "occupancy_status", "time_period", "day_of_week",
]

# Global order of the surrogate id: these raw texts ascending, nulls last.
ID_ORDER = ["location", "timestamp", "ingestion_timestamp", "available_spaces", "latitude",
            "longitude", "data_source", "pipeline_run_id"]


def staging_base(raw: DataFrame) -> DataFrame:
    """Every raw row with the legacy derived columns (no id yet).

    Keeps the parsed free spaces before clamping (``_spaces``) and the exact
    rate numerator (``_rate_units``) for later checks and means.
    """
    low = F.lower(F.col("location"))
    cap = R.first_match(low, R.LEGACY_CAPACITY, R.LEGACY_CAPACITY_DEFAULT).cast("int")
    df = raw.select(
        *raw.columns,
        P.reading_timestamp("timestamp").alias("recorded_at"),
        P.int_text("available_spaces").alias("_spaces"),
        cap.alias("total_capacity"),
    )
    spaces = F.col("_spaces")
    # BIGINT arithmetic, then back to INT where the value fits.
    occ_long = F.greatest(F.lit(0), F.col("total_capacity").cast("long") - spaces.cast("long"))
    occ = F.when(spaces.isNotNull(), occ_long.try_cast("int"))
    hour = F.hour("recorded_at")
    df = df.withColumns({
        "recorded_date": F.to_date("recorded_at"),
        "recorded_hour": hour,
        "available_spaces_clamped": F.when(spaces.isNotNull(), F.greatest(F.lit(0), spaces)),
        "current_occupancy": occ,
        "utilization_rate": occ * 100.0 / F.col("total_capacity"),
        "_rate_units": occ.cast("long") * (F.lit(RATE_BASE) / F.col("total_capacity")).cast("long"),
        "is_peak_hour": F.when(hour.isin(list(R.STAGE_PEAK_HOURS)), 1).otherwise(0),
        "location_type": R.first_match(low, R.LEGACY_LOCATION_TYPE, R.LEGACY_LOCATION_TYPE_DEFAULT),
        "time_period": R.hour_label(hour, R.LEGACY_PERIODS, R.LEGACY_PERIOD_DEFAULT),
        "day_of_week": F.date_format("recorded_at", "EEEE"),
    })
    return df.withColumn(
        "occupancy_status",
        R.ladder("utilization_rate", R.LEGACY_OCCUPANCY_STATUS, R.LEGACY_OCCUPANCY_STATUS_DEFAULT),
    )


def _project_staging(base: DataFrame) -> DataFrame:
    return base.select(
        "parking_record_id",
        F.col("location").alias("parking_location"),
        "recorded_at", "recorded_date", "recorded_hour", "total_capacity",
        F.col("available_spaces_clamped").alias("available_spaces"),
        "current_occupancy", "utilization_rate", "is_peak_hour", "location_type",
        "occupancy_status", "time_period", "day_of_week",
    )


def staging(raw: DataFrame) -> DataFrame:
    """Legacy staging with dense ids 1..n over the whole table.

    Only the raw columns that fix the order are sorted; the rest is derived after.
    """
    numbered = dense_ids(raw.select(*ID_ORDER), [F.col(c).asc_nulls_last() for c in ID_ORDER],
                         "parking_record_id")
    return _project_staging(staging_base(numbered))


def exact_mean_rate(units_col, count_col, digits: int | None = None):
    """Mean of the rate from integer rate units; rounded when ``digits`` given."""
    if digits is None:
        return (F.col(units_col) * 100) / (F.col(count_col) * RATE_BASE)
    return round_ratio(F.col(units_col) * 100, F.col(count_col) * RATE_BASE, digits)


def _rate_units(df: DataFrame):
    """Rate units recomputed from occupancy and capacity of staging rows."""
    return F.col("current_occupancy").cast("long") * (
        F.lit(RATE_BASE) / F.col("total_capacity")
    ).cast("long")


def daily_metrics(stg: DataFrame) -> DataFrame:
    """Daily metrics per exact location text (null date/location groups kept)."""
    ru = _rate_units(stg)
    peak = F.col("is_peak_hour") == 1
    agg = stg.groupBy("recorded_date", "parking_location").agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.avg("current_occupancy").alias("avg_occupancy"),
        F.max("current_occupancy").alias("max_occupancy"),
        F.min("current_occupancy").alias("min_occupancy"),
        F.sum(ru).alias("_ru"),
        F.count("utilization_rate").alias("_rn"),
        F.max("utilization_rate").alias("max_utilization_rate"),
        F.count_if(peak).alias("peak_hour_readings"),
        F.sum(F.when(peak, ru)).alias("_pru"),
        F.count(F.when(peak, F.col("utilization_rate"))).alias("_prn"),
        F.count_if(F.col("occupancy_status") == "Critical").alias("critical_status_count"),
    )
    tot = F.col("total_readings")
    return agg.withColumns({
        "avg_utilization_rate": exact_mean_rate("_ru", "_rn", 2),
        "peak_hour_avg_utilization": exact_mean_rate("_pru", "_prn", 2),
        "peak_hour_percentage": round_ratio(F.col("peak_hour_readings") * 100, tot, 2),
        "critical_status_percentage": round_ratio(F.col("critical_status_count") * 100, tot, 2),
    })


DAILY_COLUMNS = [
    "recorded_date", "parking_location", "total_readings", "avg_occupancy", "max_occupancy",
    "min_occupancy", "avg_utilization_rate", "max_utilization_rate", "peak_hour_readings",
    "peak_hour_avg_utilization", "critical_status_count", "peak_hour_percentage",
    "critical_status_percentage",
]


def location_dim(stg: DataFrame) -> DataFrame:
    """Distinct (location, capacity) with a dense key by location, nulls last."""
    pairs = stg.select(
        F.col("parking_location").alias("location_name"),
        F.col("total_capacity").alias("max_capacity"),
    ).distinct()
    keyed = dense_ids(pairs, [F.col("location_name").asc_nulls_last(),
                              F.col("max_capacity").asc_nulls_last()], "location_key")
    return keyed.select(
        "location_key", "location_name", "max_capacity",
        F.lit("Street").alias("location_category"),
        R.ladder("max_capacity", R.LEGACY_CAPACITY_SIZE, R.LEGACY_CAPACITY_SIZE_DEFAULT)
        .alias("capacity_category"),
        F.lit("Economy").alias("pricing_tier"),
    )


def invalid_rates(raw: DataFrame) -> DataFrame:
    """Unusable or capacity-breaking raw readings per cleaned location."""
    base = staging_base(raw)
    loc = P.clean_name("location")
    spaces = F.col("_spaces")
    invalid = (
        spaces.isNull() | (spaces < 0) | (spaces > F.col("total_capacity"))
        | F.col("recorded_at").isNull()
    )
    g = base.select(F.when(loc != "", loc).alias("loc"), invalid.alias("_bad"))
    agg = g.groupBy("loc").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("_bad").alias("invalid_readings")
    )
    return agg.withColumn(
        "invalid_pct", round_ratio(F.col("invalid_readings") * 100, F.col("readings"), 2)
    )


def peak_dominant(daily: DataFrame, share: float = 20.0) -> DataFrame:
    return daily.where(F.col("peak_hour_percentage") > share).select(
        "recorded_date", "parking_location", "total_readings", "peak_hour_percentage"
    ).orderBy(
        F.col("peak_hour_percentage").desc(), F.col("recorded_date").asc_nulls_last(),
        F.col("parking_location").asc_nulls_last(),
    )


def _rate_totals(base: DataFrame) -> DataFrame:
    """One-row totals over staging rows used by the tiles and summary."""
    return base.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("location").alias("_locations"),
        F.sum("_rate_units").alias("_ru"),
        F.count("utilization_rate").alias("_rn"),
        F.max("utilization_rate").alias("_max"),
        F.min("utilization_rate").alias("_min"),
        F.count_if(F.col("is_peak_hour") == 1).alias("_peak"),
        F.count_if(F.col("occupancy_status") == "Critical").alias("_critical"),
    )


def metric_tiles(base: DataFrame) -> DataFrame:
    t = _rate_totals(base)
    rows = F.col("_rows")
    return t.select(
        F.col("_rows").alias("total_records"),
        F.col("_locations").alias("locations_monitored"),
        exact_mean_rate("_ru", "_rn", 1).alias("avg_utilization"),
        F.col("_max").alias("max_utilization"),
        F.coalesce(round_ratio(F.col("_peak") * 100, rows, 1), F.lit(0.0)).alias("peak_hour_percentage"),
        F.coalesce(round_ratio(F.col("_critical") * 100, rows, 1), F.lit(0.0)).alias("critical_percentage"),
    )


def summary(base: DataFrame) -> DataFrame:
    t = _rate_totals(base)
    rows = F.col("_rows")
    return t.select(
        F.col("_rows").alias("total_readings"),
        F.col("_locations").alias("unique_locations"),
        exact_mean_rate("_ru", "_rn").alias("overall_avg_utilization"),
        exact_mean_rate("_ru", "_rn", 1).alias("avg_utilization_r1"),
        F.col("_max").alias("peak_utilization_rate"),
        F.col("_min").alias("lowest_utilization_rate"),
        F.when(rows > 0, F.col("_peak") * 100.0 / rows).otherwise(0.0).alias("peak_hour_percentage"),
        F.when(rows > 0, F.col("_critical") * 100.0 / rows).otherwise(0.0).alias("critical_percentage"),
    )


def by_location_type(base: DataFrame) -> DataFrame:
    agg = base.groupBy("location_type").agg(
        F.count(F.lit(1)).alias("total_locations"),
        F.sum("_rate_units").alias("_ru"),
        F.count("utilization_rate").alias("_rn"),
        F.max("utilization_rate").alias("peak_utilization"),
        F.sum("total_capacity").alias("total_capacity"),
        F.sum("available_spaces_clamped").alias("total_available"),
    )
    return agg.select(
        "location_type", "total_locations",
        exact_mean_rate("_ru", "_rn").alias("avg_utilization"),
        "peak_utilization", "total_capacity", "total_available",
    ).orderBy(F.col("avg_utilization").desc_nulls_last())


def hourly_pattern(base: DataFrame) -> DataFrame:
    agg = base.groupBy("recorded_hour").agg(
        F.count(F.lit(1)).alias("readings_count"),
        F.sum("_rate_units").alias("_ru"),
        F.count("utilization_rate").alias("_rn"),
        F.min("utilization_rate").alias("min_hourly_utilization"),
        F.max("utilization_rate").alias("max_hourly_utilization"),
    )
    return agg.select(
        F.col("recorded_hour").alias("hour"), "readings_count",
        exact_mean_rate("_ru", "_rn").alias("avg_hourly_utilization"),
        "min_hourly_utilization", "max_hourly_utilization",
    )


def capacity_report(base: DataFrame) -> DataFrame:
    agg = base.groupBy("location_type").agg(
        F.avg("total_capacity").alias("avg_capacity"),
        F.avg("current_occupancy").alias("avg_occupancy"),
        F.avg("available_spaces_clamped").alias("avg_available"),
        F.sum("_rate_units").alias("_ru"),
        F.count("utilization_rate").alias("_rn"),
        F.count(F.lit(1)).alias("location_count"),
    )
    return agg.select(
        "location_type", "avg_capacity", "avg_occupancy", "avg_available",
        exact_mean_rate("_ru", "_rn").alias("avg_utilization_rate"), "location_count",
    )


def status_tiles(base: DataFrame, report: DataFrame) -> DataFrame:
    """Records and locations from staging; alerts and mean from the report."""
    s = base.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("location").alias("locations"),
    )
    r = report.agg(
        F.count_if(F.col("operational_recommendation").contains("Expansion")).alias("critical_alerts"),
        F.sum(units("avg_utilization_pct")).alias("_u"),
        F.count("avg_utilization_pct").alias("_n"),
    )
    # Both sides are single-row aggregates.
    j = s.withColumn("_one", F.lit(1)).join(F.broadcast(r.withColumn("_one", F.lit(1))), "_one")
    return j.select(
        "total_records", "locations", "critical_alerts",
        round_ratio(F.col("_u"), F.col("_n") * 100, 1).alias("avg_utilization"),
    )


# --- entry points ------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_raw_readings(spark, data_dir)


def legacy_staging_readings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Number and derive every raw reading; written by full replace."""
    stg = staging(_raw(spark, data_dir))
    target = target or work_dir(spark, "legacy_staging")
    write_table(stg, target, mode="overwrite")
    return spark.read.parquet(target).select(*STAGING_COLUMNS)


def count_and_show(staged: DataFrame) -> DataFrame:
    """Every record's location and free spaces by record id, with the number of
    records on each row."""
    total = staged.agg(F.count(F.lit(1)).alias("total_records"))
    return (staged.select("parking_record_id", "parking_location", "available_spaces")
            .join(F.broadcast(total)).orderBy("parking_record_id"))


def canned_count_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer to the dashboard's fixed questions "how many" and "show me"."""
    return count_and_show(legacy_staging_readings(spark, data_dir))


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging columns without the id, for jobs that do not use it."""
    base = staging_base(_raw(spark, data_dir)).withColumn("parking_record_id", F.lit(None).cast("long"))
    return _project_staging(base)


def legacy_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_metrics(staged_rows(spark, data_dir)).select(*DAILY_COLUMNS)


def legacy_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_dim(staged_rows(spark, data_dir))


def invalid_reading_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_rates(_raw(spark, data_dir))


def peak_dominant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_dominant(daily_metrics(staged_rows(spark, data_dir)))


def kpi_metric_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_tiles(staging_base(_raw(spark, data_dir)))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary(staging_base(_raw(spark, data_dir)))


def report_by_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_location_type(staging_base(_raw(spark, data_dir)))


def report_hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_pattern(staging_base(_raw(spark, data_dir)))


def report_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity_report(staging_base(_raw(spark, data_dir)))


def kpi_status_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_tiles(staging_base(_raw(spark, data_dir)), G.report_frame(spark, data_dir))
