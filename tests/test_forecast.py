"""The weekly forecast: shape, what it may know, and its error on later days."""

import datetime as dt
import os

import pytest

from occulake.plans import forecast as W
from occulake.plans.silver import silver_inputs

HOURS = "location_key string, recorded_date date, recorded_hour int, utilization double"


def test_forecast_knows_the_past_only(spark):
    day = lambda n: dt.date(2025, 11, 1) + dt.timedelta(n)
    past = [("a", day(n), 8, 80.0 if day(n).isoweekday() == 6 else 20.0) for n in range(14)] + [("b", day(3), 5, 50.0)]
    later = [("a", day(14), 8, 100.0), ("c", day(15), 8, 100.0)]
    forecast = lambda rows: {tuple(r)[:3]: r for r in W.weekly_forecast(spark.createDataFrame(rows, HOURS), str(day(14))).collect()}
    out = forecast(past + later)
    assert out == forecast(past) and len(out) == 2 * 168
    assert {k[0] for k in out} == {"a", "b"} and {k[1] for k in out} == {day(14 + n) for n in range(7)}
    assert all(r["predicted_utilization"] == 50.0 for k, r in out.items() if k[0] == "b")
    saturday, sunday = out["a", day(14), 8], out["a", day(15), 8]
    # Fourteen hours of the day drawn to the mean (both 400 / 14), two of the week to that.
    mean = (2 * 80 + 12 * 20) / 14
    assert saturday["predicted_utilization"] == pytest.approx((160 + 4 * mean) / 6)
    assert sunday["predicted_utilization"] == pytest.approx((40 + 4 * mean) / 6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_mean(spark, data_root, scale):
    hours = W.hourly_means(silver_inputs(spark, os.path.join(data_root, scale))[2])
    errors = W.forecast_errors(W.weekly_forecast(hours), hours).first()
    assert errors["hours"] > 100
    assert errors["forecast_mae"] <= 0.85 * errors["baseline_mae"], errors
