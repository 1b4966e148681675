"""Calendar dimension over the span of the readings.

The first day is the earliest reading date in the feed (a scan with a
partial min-aggregate); the dimension then covers ``days`` consecutive days
from it, generated with ``spark.range`` so the rows are produced on the
executors. Days of week are ISO (1 = Monday); the fiscal year starts in July.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.session import prepare
from occulake.sources.tables import read_raw_readings

CALENDAR_DAYS = 731
# Month names and day names in calendar order.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Season by month.
SEASONS = [((12, 1, 2), "Winter"), ((3, 4, 5), "Spring"), ((6, 7, 8), "Summer"), ((9, 10, 11), "Autumn")]
FISCAL_START_MONTH = 7


def _lookup(index_col, names):
    return F.element_at(F.array(*[F.lit(n) for n in names]), index_col)


def calendar(start: DataFrame, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from the single-row ``start`` (column ``first_day``)."""
    spark = start.sparkSession
    offsets = spark.range(days).withColumn("_one", F.lit(1))
    dates = offsets.join(F.broadcast(start.withColumn("_one", F.lit(1))), "_one").select(
        F.date_add("first_day", F.col("id").cast("int")).alias("date_key"))
    d = F.col("date_key")
    dow = F.weekday(d) + 1
    month = F.month(d)
    season = None
    for months, name in SEASONS:
        cond = month.isin(list(months))
        season = F.when(cond, name) if season is None else season.when(cond, name)
    return dates.select(
        "date_key",
        F.year(d).alias("year"), month.alias("month"), F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"), F.weekofyear(d).alias("week_of_year"), F.quarter(d).alias("quarter"),
        F.date_format(d, "yyyy-MM-dd").alias("date_iso"),
        F.date_format(d, "dd/MM/yyyy").alias("date_eu"),
        F.date_format(d, "MM/dd/yyyy").alias("date_us"),
        _lookup(dow, DAY_NAMES).alias("day_name"),
        F.when(dow <= 5, "Weekday").otherwise("Weekend").alias("day_type"),
        (dow == 1).alias("is_monday"), (dow == 7).alias("is_sunday"),
        _lookup(month, MONTH_NAMES).alias("month_name"),
        season.alias("season"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.when(F.quarter(d).isin(1, 4), "End Quarter").otherwise("Mid Quarter").alias("quarter_type"),
        (((month == 12) & (F.dayofmonth(d) >= 24)) | ((month == 1) & (F.dayofmonth(d) <= 2)))
        .alias("is_holiday_season"),
        (dow >= 6).alias("is_weekend"),
        F.when(month >= FISCAL_START_MONTH, F.year(d)).otherwise(F.year(d) - 1).alias("fiscal_year"),
        F.when(month >= FISCAL_START_MONTH, month - (FISCAL_START_MONTH - 1))
        .otherwise(month + (13 - FISCAL_START_MONTH)).alias("fiscal_month"),
    )


def date_dimension(spark: SparkSession, data_dir: str, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar rows starting at the first reading date of the feed."""
    prepare(spark)
    raw = read_raw_readings(spark, data_dir)
    start = raw.agg(F.min(F.to_date(P.reading_timestamp("timestamp"))).alias("first_day"))
    return calendar(start, days)
