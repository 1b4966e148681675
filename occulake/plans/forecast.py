"""Utilisation forecast for the coming week, per location and hour.

The forecast is a location's usual level for the hour and the day of the week.
Levels learned from few hours lean on the next wider one: hour of the week,
then hour of the day, then the location's mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.operators.merge import materialize
from occulake.plans.silver import silver_inputs
from occulake.session import work_dir

CUTOFF = "2025-11-24"
DAYS = 7

#: Hours of history at which a level counts as much as the wider one.
TRUST_HOURS = 4


def hourly_means(facts: DataFrame) -> DataFrame:
    return facts.groupBy("location_key", "recorded_date", "recorded_hour").agg(F.avg("utilization_percentage").alias("utilization"))


def _level(total: str, count: str, wider: Column) -> Column:
    """Mean of a level's hours, drawn towards the wider level."""
    hours = F.coalesce(F.col(count), F.lit(0))
    return (F.coalesce(F.col(total), F.lit(0.0)) + TRUST_HOURS * wider) / (hours + TRUST_HOURS)


def weekly_forecast(hours: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """168 rows per location with hours before ``cutoff``; later ones are not looked at.

    location_key, forecast_date, forecast_hour, predicted_utilization (0 to 100)
    and location_mean, the forecast that knows no hours.
    """
    start = F.to_date(F.lit(cutoff))
    past = hours.where(F.col("recorded_date") < start)
    sums = lambda name: [F.sum("utilization").alias(name), F.count("utilization").alias(f"{name}_hours")]
    weekly = past.groupBy("location_key", F.col("recorded_hour").alias("forecast_hour"), P.iso_dow("recorded_date").alias("weekday")).agg(*sums("week"))
    daily = weekly.groupBy("location_key", "forecast_hour").agg(F.sum("week").alias("day"), F.sum("week_hours").alias("day_hours"))
    places = daily.groupBy("location_key").agg((F.sum("day") / F.sum("day_hours")).alias("location_mean"))
    date = F.explode(F.sequence(start, F.date_add(start, DAYS - 1)))
    slots = (places.select("location_key", "location_mean", date.alias("forecast_date"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("forecast_hour"), P.iso_dow("forecast_date").alias("weekday")))
    known = slots.join(daily, ["location_key", "forecast_hour"], "left").join(weekly, ["location_key", "forecast_hour", "weekday"], "left")
    expected = _level("week", "week_hours", _level("day", "day_hours", F.col("location_mean")))
    return known.select("location_key", "forecast_date", "forecast_hour", F.least(F.greatest(expected, F.lit(0.0)), F.lit(100.0)).alias("predicted_utilization"), "location_mean")


def forecast_errors(forecast: DataFrame, hours: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of the location's mean, over the
    forecast hours that have come to pass."""
    seen = hours.select("location_key", F.col("recorded_date").alias("forecast_date"), F.col("recorded_hour").alias("forecast_hour"), "utilization")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("utilization")))
    return forecast.join(seen, ["location_key", "forecast_date", "forecast_hour"]).agg(
        error("predicted_utilization").alias("forecast_mae"), error("location_mean").alias("baseline_mae"), F.count(F.lit(1)).alias("hours"))


def weekly_utilization_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, report_dir: str | None = None) -> DataFrame:
    """Forecast the week from ``cutoff`` on; write the errors as JSON to ``report_dir``."""
    _, _, facts = silver_inputs(spark, data_dir)
    hours = materialize(hourly_means(facts), "hourly-means")
    forecast = weekly_forecast(hours, cutoff)
    forecast_errors(forecast, hours).write.json(report_dir or work_dir(spark, "forecast-errors"))
    return forecast.drop("location_mean")
