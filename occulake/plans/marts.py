"""Income and demand per parking location, for pricing and marketing.

Readings say how full a location is, the tariff list what an hour there costs.
The hourly fact values occupied and empty spaces in money; the daily mart turns
demand and income into advice. Locations without a listed price keep their
demand figures, and null where money is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.functions import rules as R
from occulake.operators.merge import write_table
from occulake.plans import legacy as L
from occulake.session import work_dir
from occulake.sources.tables import read_location_tariffs

#: An hour's income counts as unusual from this share above or below the mean
#: income of the location at that hour of the day.
UNUSUAL_SHARE = 0.2

#: Points of utilisation by which peak hours must differ from the whole day.
PATTERN_POINTS = 5

#: Utilisation from which a location can bear a higher price, and below which
#: a lower one may fill it.
FULL_ENOUGH, TOO_EMPTY = 70, 40


def tariff_by_place(tariffs: DataFrame) -> DataFrame:
    """One tariff per place, whatever the spelling of its name.

    Of several listings of a place, the one with the fewest gaps counts, then
    the first by name.
    """
    gaps = sum(F.col(c).isNull().cast("int") for c in ("parking_type", "parking_zone", "price_per_hour"))
    listing = F.struct("parking_type", "parking_zone", "price_per_hour")
    return (tariffs.groupBy(P.clean_name("location").alias("place"))
            .agg(F.min_by(listing, F.struct(gaps, "location")).alias("listing")).select("place", "listing.*"))


def _with_tariff(rows: DataFrame, tariffs: DataFrame) -> DataFrame:
    return rows.withColumn("place", P.clean_name("parking_location")).join(tariff_by_place(tariffs), "place", "left")


def hourly_income(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """One row per location, date and hour with at least one usable reading.

    income is what the occupied spaces bring in that hour and idle_value what
    the others would have; both add up over any period, by peak hour or not.
    income_level sets the hour against the location's mean for that time of day.
    """
    place = ["parking_location", "total_capacity"]
    hours = readings.where("current_occupancy is not null and recorded_at is not null").groupBy(
        *place, "recorded_date", "recorded_hour", (F.col("is_peak_hour") == 1).alias("is_peak_hour"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("current_occupancy").alias("occupied"))
    price = F.col("price_per_hour")
    priced = _with_tariff(hours, tariffs).withColumns({
        "income": F.round(F.col("occupied") * price, 2),
        "idle_value": F.round((F.col("total_capacity") - F.col("occupied")) * price, 2),
    })
    usual = priced.groupBy(*place, "recorded_hour").agg(F.avg("income").alias("usual_income"))
    keys = L.location_dim(readings).select(
        "location_key", F.col("location_name").alias("parking_location"), F.col("max_capacity").alias("total_capacity"))
    a, b, k = priced.alias("a"), usual.alias("b"), keys.alias("k")
    same = lambda left, right, names: [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in names]
    joined = a.join(b, same("a", "b", [*place, "recorded_hour"])).join(k, same("a", "k", place))
    income, mean = F.col("income"), F.col("usual_income")
    return joined.select(
        "k.location_key", "a.recorded_date", "a.recorded_hour", "is_peak_hour", "parking_type", "parking_zone", "readings",
        F.round("occupied", 2).alias("occupied_spaces"), "income", "idle_value",
        F.when(income > mean * (1 + UNUSUAL_SHARE), "above usual").when(income < mean * (1 - UNUSUAL_SHARE), "below usual")
        .when(income.isNotNull(), "usual").alias("income_level"))


def daily_insights(daily: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Demand, income and advice per location text and day.

    income_per_space is an average hour's income of one space; revenue_score
    sets it against the mean of all locations on that day (100 = mean).
    """
    use, peak_gap = F.col("avg_utilization_rate"), F.col("peak_hour_avg_utilization") - F.col("avg_utilization_rate")
    priced = _with_tariff(daily, tariffs).withColumn("income_per_space", use / 100 * F.col("price_per_hour"))
    by_day = priced.groupBy(F.col("recorded_date").alias("day")).agg(
        F.avg("income_per_space").alias("mean_income"), F.avg("price_per_hour").alias("mean_price"))
    price, mean_price = F.col("price_per_hour"), F.col("mean_price")
    critical = F.col("critical_status_count")
    return priced.join(by_day, F.col("recorded_date").eqNullSafe(F.col("day"))).select(
        "recorded_date", "parking_location", "parking_type", "parking_zone", "total_readings", "avg_utilization_rate",
        R.ladder(use, R.LEGACY_RECOMMENDATION, R.LEGACY_RECOMMENDATION_DEFAULT).alias("recommendation"),
        F.when(peak_gap >= PATTERN_POINTS, "fuller at peak hours").when(peak_gap <= -PATTERN_POINTS, "emptier at peak hours")
        .when(peak_gap.isNotNull(), "even").alias("usage_pattern"),
        F.when(critical * 2 >= F.col("total_readings"), "mostly full").when(critical > 0, "full at times")
        .otherwise("never full").alias("capacity_health"),
        F.when((use >= FULL_ENOUGH) & (price <= mean_price), "raise price").when(use >= FULL_ENOUGH, "add spaces")
        .when((use < TOO_EMPTY) & (price > mean_price), "lower price").when(use < TOO_EMPTY, "advertise")
        .when(use.isNotNull(), "keep").alias("strategy"),
        F.round("income_per_space", 2).alias("income_per_space"),
        F.round(F.try_divide(F.col("income_per_space") * 100, F.col("mean_income")), 1).alias("revenue_score"))


def ranking(insights: DataFrame) -> DataFrame:
    """Newest day first, and its busiest locations first."""
    return insights.select("recorded_date", "parking_location", "avg_utilization_rate", "recommendation").orderBy(
        F.desc_nulls_last("recorded_date"), F.desc_nulls_last("avg_utilization_rate"), F.asc_nulls_last("parking_location"))


def legacy_utilization_fact(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the hourly income fact and return it."""
    target = target or work_dir(spark, "hourly_income")
    write_table(hourly_income(L.staged_rows(spark, data_dir), read_location_tariffs(spark, data_dir)), target)
    return spark.read.parquet(target)


def legacy_parking_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketing mart over all readings."""
    return daily_insights(L.daily_metrics(L.staged_rows(spark, data_dir)), read_location_tariffs(spark, data_dir))


def daily_by_location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketing mart as a ranked list."""
    return ranking(legacy_parking_insights(spark, data_dir))
