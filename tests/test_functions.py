"""Parsers, exact rounding and rule helpers on small hand-built rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.functions import rules as R
from occulake.functions.rounding import round_ratio


def _one(spark, value, fn, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(fn("v").alias("r")).first()["r"]


def test_reading_timestamp_accepts_only_two_layouts(spark):
    ok = {"2025-09-01T08:15:00": dt.datetime(2025, 9, 1, 8, 15), "2025-09-01 08:15:00": dt.datetime(2025, 9, 1, 8, 15)}
    for text, expected in ok.items():
        assert _one(spark, text, P.reading_timestamp) == expected
    for text in ["ukjent", "", None, "01.09.2025 08:15", "2025-02-30 00:00:00", " 2025-09-01 08:15:00",
                 "2025-09-01T08:15:00.5", "2025-9-1 8:15:00"]:
        assert _one(spark, text, P.reading_timestamp) is None, text


def test_int_text_is_strict(spark):
    assert _one(spark, "+5", P.int_text) == 5
    assert _one(spark, "-12", P.int_text) == -12
    for text in [" 5", "5.0", "n/a", "", None, "1e3", "99999999999"]:
        assert _one(spark, text, P.int_text) is None, text


def test_decimal_text_rejects_decimal_comma(spark):
    assert _one(spark, "58.97", P.decimal_text) == 58.97
    assert _one(spark, "0.0", P.decimal_text) == 0.0
    for text in ["58,97", "1e5", "NaN", " 5.1", "", None, "5d"]:
        assert _one(spark, text, P.decimal_text) is None, text


def test_eu_timestamp_and_date(spark):
    df = spark.createDataFrame([("01.09.2025", "08:15"), ("2025-09-01", "08:15"), ("01.09.2025", "08.15"),
                                (None, "08:15")], "d string, t string")
    got = [r[0] for r in df.select(P.eu_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2025, 9, 1, 8, 15), None, None, None]
    assert _one(spark, "31.12.2025", P.eu_date) == dt.date(2025, 12, 31)


def test_iso_created_at_with_zone_and_fraction(spark):
    assert _one(spark, "2025-05-15T01:40:42.000000", P.iso_created_at) == dt.datetime(2025, 5, 15, 1, 40, 42)
    assert _one(spark, "2025-05-15T01:40:42Z", P.iso_created_at) == dt.datetime(2025, 5, 15, 1, 40, 42)
    assert _one(spark, "yesterday", P.iso_created_at) is None


def test_iso_day_of_week_sunday_is_seven(spark):
    sunday = dt.datetime(2025, 11, 30, 12, 0)
    assert spark.createDataFrame([(sunday,)], "t timestamp").select(P.iso_dow("t")).first()[0] == 7


def _expected(num, den, digits):
    q = (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20),
       st.integers(0, 3))
def test_round_ratio_is_half_away_from_zero(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), digits)).collect()]
    assert got == [_expected(n, d, digits) for n, d in pairs]


def test_round_ratio_ties_and_guards(spark):
    df = spark.createDataFrame([(5, 1000), (-5, 1000), (1, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, wide=False)).collect()]
    assert got == [0.01, -0.01, None, None]


def test_first_match_and_ladder(spark):
    df = spark.createDataFrame([("jernbanen sentrum",), ("parkhus",), (None,), ("stasjon",)], "v string")
    got = [r[0] for r in df.select(R.first_match("v", R.SILVER_CATEGORY, "residential")).collect()]
    assert got == ["transport_hub", "recreational", "residential", "transport_hub"]
    lad = spark.createDataFrame([(100.0,), (89.99,), (None,)], "u double").select(
        R.ladder("u", R.UTILIZATION_CATEGORY, "very_low_utilization")).collect()
    assert [r[0] for r in lad] == ["at_capacity", "high_utilization", "very_low_utilization"]
