"""Reports and dashboard views over the bronze, silver and gold tables.

Each function takes the frames it reads, so the same code serves the lazy
chain and tables already written. The ``*_job`` style entry points below
take ``(spark, data_dir)`` and build their inputs from the raw feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.functions.rounding import round_ratio, units
from occulake.plans import bronze as B
from occulake.plans import gold as G
from occulake.plans.silver import silver_inputs
from occulake.session import AS_OF_DEFAULT, TABLES_SETTING, prepare
from occulake.sources.tables import read_raw_readings


# --- over the silver facts -------------------------------------------------

def utilization_summary(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean and max utilisation and reading count per location."""
    per = facts.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.sum(units("utilization_percentage")) / F.count(F.lit(1)) / 100.0).alias("avg_utilization"),
        F.max("utilization_percentage").alias("max_utilization"),
    )
    cats = locations.select("location_key", "location_category")
    return per.join(cats, "location_key").select(
        "location_key", "location_category", "readings", "avg_utilization", "max_utilization"
    )


def top_locations(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k locations with the highest mean utilisation, ranked."""
    per = facts.groupBy("location_key").agg(
        F.sum(units("utilization_percentage")).alias("_u"),
        F.count(F.lit(1)).alias("readings"),
    ).withColumn("_mean", F.col("_u") / F.col("readings"))
    order = [F.col("_mean").desc(), F.col("location_key").asc()]
    top = per.orderBy(*order).limit(k)
    # At most k rows remain; numbering them needs no partitioning.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "location_key",
        round_ratio(F.col("_u"), F.col("readings") * 100, 2).alias("avg_utilization"),
        "readings",
    )


def peak_hour_profile(facts: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Peak-hour utilisation by hour of day over the last day before ``as_of``."""
    since = F.date_sub(F.to_date(F.lit(as_of)), 1).cast("timestamp")
    f = facts.where(F.col("is_peak_hour") & (F.col("recorded_timestamp") >= since))
    u = units("utilization_percentage")
    agg = f.groupBy("recorded_hour").agg(
        F.sum(u).alias("_u"), F.max(u).alias("_m"), F.count(F.lit(1)).alias("reading_count")
    )
    return agg.select(
        F.col("recorded_hour").alias("hour_of_day"),
        round_ratio(F.col("_u"), F.col("reading_count") * 100, 1).alias("avg_utilization"),
        round_ratio(F.col("_m"), F.lit(100), 1).alias("peak_utilization"),
        "reading_count",
    )


def daily_trend(facts: DataFrame, as_of: str = AS_OF_DEFAULT, days: int = 7) -> DataFrame:
    """Daily mean and peak utilisation, active locations, for the latest days."""
    since = F.date_sub(F.to_date(F.lit(as_of)), days).cast("timestamp")
    f = facts.where(F.col("recorded_timestamp") >= since)
    u = units("utilization_percentage")
    agg = f.groupBy("recorded_date").agg(
        F.sum(u).alias("_u"), F.max(u).alias("_m"),
        F.count_distinct("location_key").alias("active_locations"),
        F.count(F.lit(1)).alias("total_readings"),
    )
    latest = agg.orderBy(F.col("recorded_date").desc()).limit(days)
    return latest.select(
        F.col("recorded_date").alias("date_key"),
        round_ratio(F.col("_u"), F.col("total_readings") * 100, 1).alias("daily_avg_utilization"),
        round_ratio(F.col("_m"), F.lit(100), 1).alias("daily_peak_utilization"),
        "active_locations", "total_readings",
    )


# --- over the gold report --------------------------------------------------

def current_board(board: DataFrame) -> DataFrame:
    """Dashboard rows that are current, by utilisation."""
    return board.where(F.col("data_freshness") == "current").select(
        "location_key", "utilization_percentage", "available_spaces", "capacity_status",
        "minutes_since_update",
    ).orderBy(F.col("utilization_percentage").desc_nulls_last(), F.col("location_key").asc())


def last_days(report: DataFrame, as_of: str = AS_OF_DEFAULT, days: int = 30) -> DataFrame:
    """Report rows of the last ``days`` days before ``as_of``, newest first."""
    since = F.date_sub(F.to_date(F.lit(as_of)), days)
    return report.where(F.col("recorded_date") >= since).select(
        "recorded_date", "location_key", "avg_utilization_pct", "utilization_status",
        "operational_recommendation", "overall_performance_score",
    ).orderBy(
        F.col("recorded_date").desc(), F.col("overall_performance_score").desc_nulls_last(),
        F.col("location_key").asc(),
    )


def high_demand(report: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Location-days with mean utilisation above ``threshold``, highest first."""
    return report.where(F.col("avg_utilization_pct") > threshold).select(
        "recorded_date", "location_key", "avg_utilization_pct", "total_readings",
        "utilization_status",
    ).orderBy(
        F.col("avg_utilization_pct").desc(), F.col("recorded_date").desc(),
        F.col("location_key").asc(),
    )


def category_performance(report: DataFrame) -> DataFrame:
    """Mean of daily mean utilisation per location category."""
    return report.groupBy("location_category").agg(
        (F.sum(units("avg_utilization_pct")) / F.count(F.lit(1)) / 100.0)
        .alias("avg_daily_utilization"),
        F.count(F.lit(1)).alias("location_days"),
        F.count_distinct("location_key").alias("locations"),
    )


def expansion_candidates(report: DataFrame) -> DataFrame:
    """Locations whose report recommends capacity expansion, with day counts."""
    r = report.where(F.col("operational_recommendation").contains("Consider Capacity Expansion"))
    return r.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("recorded_date").alias("first_day"),
        F.max("recorded_date").alias("last_day"),
    )


# --- over bronze -----------------------------------------------------------

def window_average(bronze: DataFrame, day: str = "2025-10-15", from_hour: int = 8,
                   to_hour: int = 18) -> DataFrame:
    """Mean free spaces per location on one day between two hours (inclusive)."""
    b = bronze.where(
        (F.col("recorded_date") == F.to_date(F.lit(day)))
        & F.hour("recorded_timestamp").between(from_hour, to_hour)
    )
    return b.groupBy("location").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("available_spaces_int").alias("avg_free"),
    )


def hourly_series(bronze: DataFrame, as_of: str = AS_OF_DEFAULT, hours: int = 24) -> DataFrame:
    """Hour buckets of the last ``hours`` hours: readings, mean and std of free spaces."""
    end = F.to_timestamp(F.lit(as_of))
    start = end - F.make_interval(hours=F.lit(hours))
    b = bronze.where((F.col("recorded_timestamp") >= start) & (F.col("recorded_timestamp") < end))
    return b.groupBy(F.date_trunc("hour", "recorded_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("available_spaces_int").alias("avg_free"),
        F.stddev_samp("available_spaces_int").alias("std_free"),
    )


def approx_daily_locations(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and an approximate distinct location count per day (HyperLogLog++)."""
    return bronze.groupBy("recorded_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(P.clean_name("location"), rsd).cast("double")
        .alias("approx_locations"),
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """How gated raw readings repeat, per cleaned location.

    exact_copies counts rows beyond the first of each identical raw row;
    redelivered counts readings (location, time) landed by more than one run;
    conflicting counts readings landed with more than one free-space value.
    Identical rows are grouped first, so exact copies collapse on the map
    side before any reading-level roll-up.
    """
    g = B.gate(B.typed_readings(raw)).withColumn("loc", P.clean_name("location"))
    raw_cols = list(raw.columns)
    same_rows = g.groupBy("loc", "recorded_timestamp", *raw_cols).agg(F.count(F.lit(1)).alias("_n"))
    several = lambda value: F.min(value) != F.max(value)
    per_reading = same_rows.groupBy("loc", "recorded_timestamp").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        several(F.col("pipeline_run_id")).alias("_redelivered"),
        several(P.int_text("available_spaces")).alias("_conflicting"),
    )
    per_loc = per_reading.groupBy("loc").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("readings"),
        (F.sum("_rows") - F.sum("_distinct_rows")).alias("exact_copies"),
        F.count_if("_redelivered").alias("redelivered"),
        F.count_if("_conflicting").alias("conflicting"),
    )
    return per_loc.select("loc", "rows", "readings", "exact_copies", "redelivered", "conflicting")


# --- entry points ------------------------------------------------------------

def location_utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, locations, facts = silver_inputs(spark, data_dir)
    return utilization_summary(facts, locations)


def top_locations_by_utilization(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    _, _, facts = silver_inputs(spark, data_dir)
    return top_locations(facts, k)


def peak_hour_profile_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    _, _, facts = silver_inputs(spark, data_dir)
    return peak_hour_profile(facts, as_of)


def daily_trend_7d(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    _, _, facts = silver_inputs(spark, data_dir)
    return daily_trend(facts, as_of, 7)


def current_occupancy_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_board(G.gold_dashboard_metrics(spark, data_dir))


def report_last_30_days(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return last_days(G.report_frame(spark, data_dir), as_of, 30)


def high_demand_locations(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    return high_demand(G.report_frame(spark, data_dir), threshold)


def category_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_performance(G.report_frame(spark, data_dir))


def expansion_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expansion_candidates(G.report_frame(spark, data_dir))


def _bronze(spark: SparkSession, data_dir: str, since: Column | None = None, until: Column | None = None) -> DataFrame:
    """Bronze of a span of time: the refreshed table if the session names one, else built."""
    prepare(spark)
    root = spark.conf.get(TABLES_SETTING, None)
    if not root:
        return B.bronze_table(read_raw_readings(spark, data_dir), since, until)
    bronze = B.read_bronze(spark, f"{root}/bronze_readings_load")
    if since is not None:
        bronze = bronze.where((F.col("recorded_date") >= F.to_date(since)) & (F.col("recorded_timestamp") >= since))
    if until is not None:
        bronze = bronze.where((F.col("recorded_date") <= F.to_date(until)) & (F.col("recorded_timestamp") <= until))
    return bronze


def bronze_preview(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """The first rows of the bronze table by merge key, for a look at the data."""
    return _bronze(spark, data_dir).orderBy("merge_key").limit(rows)


def window_average_spaces(spark: SparkSession, data_dir: str, day: str = "2025-10-15",
                          from_hour: int = 8, to_hour: int = 18) -> DataFrame:
    start = F.to_timestamp(F.lit(day))
    return window_average(_bronze(spark, data_dir, start, start + F.expr("INTERVAL 1 DAY")), day, from_hour, to_hour)


def hourly_time_series_24h(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    end = F.to_timestamp(F.lit(as_of))
    return hourly_series(_bronze(spark, data_dir, end - F.expr("INTERVAL 24 HOURS"), end), as_of, 24)


def approx_daily_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_locations(_bronze(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return duplicate_report(read_raw_readings(spark, data_dir))
