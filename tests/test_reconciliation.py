"""Lost readings and layer checks against hand-worked rows."""

import datetime as dt

from occulake.plans import bronze as B
from occulake.plans import quality as Q
from occulake.plans import silver as S


def test_consistency_checks(spark):
    time = lambda *a: dt.datetime(*a)
    frame = spark.createDataFrame
    bronze = frame([(time(2019, 12, 31), 5), (time(2025, 11, 30), -1), (time(2025, 11, 29, 23, 59), None), (None, 0)], "recorded_timestamp timestamp, available_spaces_int int")
    facts = frame([(time(2025, 12, 1, 1), 150.0), (time(2025, 12, 1, 1, 0, 1), 150.5), (time(2025, 11, 1), -0.5), (time(2025, 10, 31), None)],
                  "recorded_timestamp timestamp, utilization_percentage double")
    locations = frame([(58.0, 6.0, 1), (57.9, None, 2001), (None, 6.1, 0), (None, 5.5, None)], "latitude double, longitude double, estimated_capacity int")
    report = frame([("Critical - At Capacity", 89.9, "Consider Capacity Expansion", 0, 1, 5.0), ("Critical - At Capacity", 90.0, "Consider Capacity Expansion", 1, 0, None),
                    ("Moderate - Good Utilization", 90.0, "Address Peak Hour Constraints", 1, 0, 1.0), (None, None, None, None, None, None)],
                   "utilization_status string, avg_utilization_pct double, operational_recommendation string, at_capacity_count long, peak_constraint_count long, overall_performance_score double")
    insights = frame([("High Demand - Consider Expansion", 79.0), ("High Demand - Consider Expansion", 80.0), ("Very Low Demand - Strategic Review Needed", 40.5),
                      ("Very Low Demand - Strategic Review Needed", None)], "recommendation string, avg_utilization_rate double")
    out = Q.consistency_checks(bronze, locations, facts, report, insights).collect()
    assert {r["check_name"]: r["failures"] for r in out} == {
        "bronze_too_old": 1, "bronze_stale": 2, "bronze_negative_spaces": 1, "facts_future": 1, "facts_old": 1, "facts_utilization_range": 2,
        "locations_bounds": 2, "locations_capacity": 2, "report_status": 2, "report_recommendation": 2, "report_incomplete": 2, "insights_recommendation": 2}
    assert all(r["layer"] == r["check_name"].split("_")[0] and r["should_warn"] == r["should_error"] == (r["failures"] > 0) for r in out)
