"""Income, advice, predictive features and load metrics against hand-worked values."""

import datetime as dt

import pytest

from occulake.plans import  marts

TARIFFS = "location string, parking_type string, parking_zone string, price_per_hour double"
STAGED = ("parking_location string, recorded_at timestamp, recorded_date date, recorded_hour int, total_capacity int, "
          "current_occupancy int, is_peak_hour int")
DAILY = ("recorded_date date, parking_location string, total_readings long, avg_utilization_rate double, "
         "peak_hour_avg_utilization double, critical_status_count long")


@pytest.fixture(scope="module")
def tariffs(spark):
    return spark.createDataFrame([
        ("Torget", "Garage", "A", 20.0), (" TORGET ", None, "B", 99.0), ("Havna", "Street", "B", 40.0), ("Parken", "Surface", None, None),
    ], TARIFFS)


def test_hourly_income(spark, tariffs):
    def reading(place, day, hour, minute, occupied, peak):
        at = dt.datetime(2025, 11, day, hour, minute)
        return place, at, at.date(), hour, 100, occupied, peak

    rows = [reading("torget", 1, 8, 0, 40, 1), reading("torget", 1, 8, 30, 60, 1), reading("torget", 2, 8, 0, 10, 1),
            reading("torget", 1, 12, 0, 30, 0), reading("Ukjent", 1, 8, 0, 5, 1), reading(None, 1, 8, 0, 7, 1), reading("torget", 3, 8, 0, None, 1)]
    out = {(r["location_key"], r["recorded_date"].day, r["recorded_hour"]): r for r in marts.hourly_income(spark.createDataFrame(rows, STAGED), tariffs).collect()}
    assert len(out) == 5
    keys = sorted({k[0] for k in out})
    assert keys == [1, 2, 3]  # Ukjent, torget, null
    first, second, noon = out[2, 1, 8], out[2, 2, 8], out[2, 1, 12]
    assert (first["occupied_spaces"], first["income"], first["idle_value"], first["readings"]) == (50.0, 1000.0, 1000.0, 2)
    assert (first["income_level"], second["income_level"], noon["income_level"]) == ("above usual", "below usual", "usual")
    assert first["parking_type"] == "Garage" and first["is_peak_hour"] and not noon["is_peak_hour"]
    assert out[1, 1, 8]["income"] is None and out[1, 1, 8]["income_level"] is None
    assert out[3, 1, 8]["occupied_spaces"] == 7.0


def test_daily_insights_and_ranking(spark, tariffs):
    day = dt.date(2025, 11, 1)
    rows = [(day, "Torget", 10, 80.0, 90.0, 5), (day, "Havna", 10, 20.0, 10.0, 0), (day, "Parken", 10, 50.0, 51.0, 1),
            (None, None, 2, None, None, 0), (dt.date(2025, 11, 2), "Havna", 10, 75.0, None, 0)]
    mart = marts.daily_insights(spark.createDataFrame(rows, DAILY), tariffs)
    out = {(r["recorded_date"], r["parking_location"]): r for r in mart.collect()}
    assert len(out) == 5
    labels = lambda r: (r["usage_pattern"], r["capacity_health"], r["strategy"], r["revenue_score"])
    # An hour of a space brings 16 at Torget and 8 at Havna, 12 on average.
    assert labels(out[day, "Torget"]) == ("fuller at peak hours", "mostly full", "raise price", 133.3)
    assert labels(out[day, "Havna"]) == ("emptier at peak hours", "never full", "lower price", 66.7)
    assert labels(out[day, "Parken"]) == ("even", "full at times", "keep", None)
    assert labels(out[None, None]) == (None, "never full", None, None)
    assert [r["parking_location"] for r in marts.ranking(mart).collect()] == ["Havna", "Torget", "Parken", "Havna", None]
