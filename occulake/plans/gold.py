"""Gold layer: daily performance report and the live dashboard board.

Both read the silver facts and locations. Means and scores are rounded from
exact integer sums (see ``functions.rounding``), so a report row does not
change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.functions import rules as R
from occulake.functions.rounding import round_ratio, units
from occulake.operators.latest import latest_per_key
from occulake.operators.merge import write_table
from occulake.plans.silver import silver_inputs
from occulake.session import AS_OF_DEFAULT, work_dir

DASHBOARD_AS_OF = "2025-11-30 12:00:00"

REPORT_COLUMNS = [
    "recorded_date", "location_key", "location_category", "business_segment", "total_readings",
    "unique_time_slots", "avg_utilization_pct", "peak_utilization_pct", "peak_hour_readings",
    "peak_hour_avg_utilization", "at_capacity_count", "peak_constraint_count",
    "utilization_status", "operational_recommendation", "overall_performance_score",
]

DASHBOARD_COLUMNS = [
    "location_key", "estimated_capacity", "last_updated", "available_spaces", "occupied_spaces",
    "utilization_percentage", "minutes_since_update", "data_freshness", "capacity_status",
    "total_locations", "current_locations", "system_avg_utilization", "system_avg_capacity",
    "system_total_occupied", "system_total_available", "system_status", "critical_locations",
    "near_critical_locations",
]


def performance_report(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per (recorded_date, location_key) of facts."""
    ts = F.col("recorded_timestamp")
    peak = F.col("is_peak_hour")
    u_units = units("utilization_percentage")
    daily = facts.groupBy("recorded_date", "location_key").agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.count_distinct(F.hour(ts), F.minute(ts)).alias("unique_time_slots"),
        F.sum(u_units).alias("_u"),
        F.max("utilization_percentage").alias("peak_utilization_pct"),
        F.count_if(peak).alias("peak_hour_readings"),
        F.sum(F.when(peak, u_units)).alias("_pu"),
        F.count_if(F.col("utilization_category") == "at_capacity").alias("at_capacity_count"),
        F.count_if(F.col("operational_status") == "peak_constraint").alias("peak_constraint_count"),
    )
    total = F.col("total_readings")
    daily = daily.withColumns({
        "avg_utilization_pct": round_ratio(F.col("_u"), total * 100, 2),
        "peak_hour_avg_utilization": round_ratio(F.col("_pu"), F.col("peak_hour_readings") * 100, 2),
    })
    # overall = 0.4 avg + 0.3 min(peak_avg, 100) + 0.3 * 100 * total / 96, on
    # the rounded means, as an exact ratio over 96000 rounded to 1 decimal.
    a = units("avg_utilization_pct")
    p = F.least(units("peak_hour_avg_utilization"), F.lit(10000))
    numerator = (a * 4 + p * 3) * R.READINGS_PER_DAY + total * 30000
    daily = daily.withColumn(
        "overall_performance_score",
        F.when(F.col("peak_hour_avg_utilization").isNotNull(),
               round_ratio(numerator, F.lit(1000 * R.READINGS_PER_DAY), 1)),
    )
    attrs = locations.select("location_key", "location_category", "business_segment")
    rep = daily.join(attrs, "location_key", "inner")
    avg = F.col("avg_utilization_pct")
    rep = rep.withColumns({
        "utilization_status": R.ladder(avg, R.REPORT_STATUS, R.REPORT_STATUS_DEFAULT),
        "operational_recommendation": F.when(
            F.col("at_capacity_count") * 10 > total * 3, "Consider Capacity Expansion"
        ).when(
            F.col("peak_constraint_count") * 5 > total, "Address Peak Hour Constraints"
        ).when(
            (avg < 30) & F.col("business_segment").contains("premium"), "Marketing Opportunity"
        ).otherwise("Monitor Performance"),
    })
    return rep.select(*REPORT_COLUMNS)


def dashboard_metrics(facts: DataFrame, locations: DataFrame,
                      as_of: str = DASHBOARD_AS_OF) -> DataFrame:
    """Every location with its latest recent reading and system-wide KPIs."""
    as_of_ts = F.to_timestamp(F.lit(as_of))
    # The last 30 minutes up to as_of: a reading after as_of is not yet known
    # to a board shown at as_of.
    recent = facts.where(
        (F.col("recorded_timestamp") >= as_of_ts - F.expr("INTERVAL 30 MINUTES"))
        & (F.col("recorded_timestamp") <= as_of_ts)
    )
    latest = latest_per_key(
        recent.select("location_key", "recorded_timestamp", "occupancy_key", "available_spaces",
                      "occupied_spaces", "utilization_percentage"),
        ["location_key"], ["recorded_timestamp", "occupancy_key"],
    ).select(
        "location_key",
        F.col("recorded_timestamp").alias("last_updated"),
        "available_spaces", "occupied_spaces", "utilization_percentage",
    )
    board = locations.select("location_key", "estimated_capacity").join(latest, "location_key", "left")
    lu = F.col("last_updated")
    board = board.withColumns({
        "minutes_since_update": (F.unix_micros(as_of_ts) - F.unix_micros(lu)) / F.lit(60_000_000.0),
        "data_freshness": F.when(lu >= as_of_ts - F.expr("INTERVAL 10 MINUTES"), "current")
        .when(lu >= as_of_ts - F.expr("INTERVAL 30 MINUTES"), "recent")
        .otherwise("stale"),
        "capacity_status": R.ladder("utilization_percentage", R.CAPACITY_STATUS,
                                    R.CAPACITY_STATUS_DEFAULT),
    })
    u = F.col("utilization_percentage")
    kpi = board.agg(
        F.count(F.lit(1)).alias("total_locations"),
        F.count_if(F.col("data_freshness") == "current").alias("current_locations"),
        F.sum(units(u)).alias("_u"),
        F.count(u).alias("_n"),
        F.sum("estimated_capacity").alias("_cap"),
        F.sum("occupied_spaces").alias("system_total_occupied"),
        F.sum("available_spaces").alias("system_total_available"),
        F.count_if(F.col("capacity_status") == "full").alias("critical_locations"),
        F.count_if(F.col("capacity_status") == "almost_full").alias("near_critical_locations"),
    )
    kpi = kpi.select(
        "total_locations", "current_locations",
        round_ratio(F.col("_u"), F.col("_n") * 100, 1).alias("system_avg_utilization"),
        round_ratio(F.col("_cap"), F.col("total_locations"), 0).alias("system_avg_capacity"),
        "system_total_occupied", "system_total_available",
        # Status on the unrounded mean: compare sum with threshold * count.
        F.when(F.col("_n") == 0, "system_available")
        .when(F.col("_u") >= F.col("_n") * 9000, "system_overloaded")
        .when(F.col("_u") >= F.col("_n") * 7500, "system_busy")
        .when(F.col("_u") >= F.col("_n") * 5000, "system_moderate")
        .otherwise("system_available").alias("system_status"),
        "critical_locations", "near_critical_locations",
    )
    # The KPI frame is exactly one row: attach it to every board row.
    out = board.withColumn("_one", F.lit(1)).join(
        F.broadcast(kpi.withColumn("_one", F.lit(1))), "_one"
    )
    return out.select(*DASHBOARD_COLUMNS)


def gold_performance_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                            target: str | None = None) -> DataFrame:
    """Daily performance report per location, written as a table."""
    _, locations, facts = silver_inputs(spark, data_dir, as_of)
    report = performance_report(facts, locations)
    target = target or work_dir(spark, "gold_report")
    write_table(report, target)
    return spark.read.parquet(target).select(*REPORT_COLUMNS)


def report_frame(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The daily report as a lazy frame, for reports built on top of it."""
    _, locations, facts = silver_inputs(spark, data_dir, as_of)
    return performance_report(facts, locations)


def gold_dashboard_metrics(spark: SparkSession, data_dir: str,
                           as_of: str = DASHBOARD_AS_OF) -> DataFrame:
    """Live board over the silver tables at ``as_of``."""
    _, locations, facts = silver_inputs(spark, data_dir, AS_OF_DEFAULT)
    return dashboard_metrics(facts, locations, as_of)
