"""Bronze, silver and gold: reference SQL at sf0.01 and hand-built edge rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from occulake.plans import bronze as B
from occulake.plans import gold as G
from occulake.plans import silver as S
from occulake.plans.reference_sql import reference_sql
from occulake.sources.tables import RAW_READINGS
from tests.compare import duckdb_result, frames_match

CORE = ["typed_readings", "bronze_readings", "location_entities", "occupancy_facts"]


@pytest.mark.parametrize("job, files", [
    (B.bronze_readings_load, CORE[:2]),
    (S.silver_locations, CORE[:3]),
    (S.silver_occupancy_facts, CORE),
    (G.gold_performance_report, CORE + ["performance_report"]),
])
def test_matches_reference_sql(spark, sf001, job, files):
    ok, msg = frames_match(job(spark, sf001), duckdb_result(sf001, reference_sql(*files)))
    assert ok, msg


def _raw(spark, rows):
    full = []
    for r in rows:
        d = dict(date="01.10.2025", time="08:00", location=None, latitude="58.95", longitude="5.75",
                 available_spaces=None, timestamp=None, data_source="sensor_api",
                 ingestion_timestamp="2025-10-01T08:01:00.000000", pipeline_run_id="RUN_20251001_0800")
        d.update(r)
        full.append(tuple(d[f] for f in RAW_READINGS.fieldNames()))
    return spark.createDataFrame(full, RAW_READINGS)


def test_bronze_gate_and_latest_landing_wins(spark):
    raw = _raw(spark, [
        dict(location="Sentrum P1", available_spaces="100", timestamp="2025-10-01T08:00:00"),
        # A correction of the same reading, landed later: it wins.
        dict(location="Sentrum P1", available_spaces="90", timestamp="2025-10-01 08:00:30",
             ingestion_timestamp="2025-10-02T08:00:00.000000"),
        dict(location="Sentrum P1", available_spaces="n/a", timestamp="2025-10-01T09:00:00"),
        dict(location=None, available_spaces="5", timestamp="2025-10-01T09:00:00"),
        dict(location="   ", available_spaces="5", timestamp="2025-10-01T09:00:00"),
        dict(location="Sentrum P1", available_spaces="5", timestamp="ukjent"),
    ])
    rows = B.bronze_table(raw).collect()
    keys = sorted(r["merge_key"] for r in rows)
    assert keys == ["   _20251001_0900", "Sentrum P1_20251001_0800"]
    win = [r for r in rows if r["merge_key"].startswith("Sentrum")][0]
    assert win["available_spaces_int"] == 90


def test_facts_and_report_edges(spark):
    # A Sunday with readings only off-peak: the report score must be null.
    raw = _raw(spark, [
        dict(location="Forum Vest", available_spaces=str(v), timestamp=f"2025-11-30T{h:02d}:{m:02d}:00",
             ingestion_timestamp=f"2025-11-30T{h:02d}:{m:02d}:30.000000")
        for h, m, v in [(11, 0, 35), (11, 15, 0), (12, 0, 350), (13, 0, 400)]
    ])
    bronze = B.bronze_table(raw)
    locs = S.location_entities(bronze, "2025-12-01 00:00:00")
    facts = S.occupancy_facts(bronze, locs)
    f = {r["available_spaces"]: r for r in facts.collect()}
    assert 400 not in f  # more free spaces than capacity 350
    assert f[0]["utilization_percentage"] == 100.0 and f[0]["utilization_category"] == "at_capacity"
    assert f[35]["utilization_percentage"] == 90.0 and f[35]["day_of_week"] == 7
    assert f[35]["time_period"] == "business_hours" and not f[35]["is_peak_hour"]
    rep = G.performance_report(facts, locs).collect()
    assert len(rep) == 1
    r = rep[0]
    assert r["peak_hour_readings"] == 0
    assert r["peak_hour_avg_utilization"] is None and r["overall_performance_score"] is None
    assert r["avg_utilization_pct"] == 63.33 and r["operational_recommendation"] == "Consider Capacity Expansion"


def test_dashboard_latest_reading_and_kpis(spark):
    raw = _raw(spark, [
        dict(location="Forum Vest", available_spaces="35", timestamp="2025-11-30T11:55:00"),
        dict(location="Forum Vest", available_spaces="70", timestamp="2025-11-30T11:40:00"),
        dict(location="Byhallen", available_spaces="125", timestamp="2025-11-30T09:00:00"),
    ])
    bronze = B.bronze_table(raw)
    locs = S.location_entities(bronze, "2025-12-01 00:00:00")
    board = {r["location_key"]: r for r in G.dashboard_metrics(S.occupancy_facts(bronze, locs), locs,
                                                                 "2025-11-30 12:00:00").collect()}
    assert len(board) == 2
    forum = [r for r in board.values() if r["estimated_capacity"] == 350][0]
    assert forum["available_spaces"] == 35 and forum["data_freshness"] == "current"
    assert forum["minutes_since_update"] == 5.0 and forum["capacity_status"] == "almost_full"
    other = [r for r in board.values() if r["estimated_capacity"] == 250][0]
    assert other["last_updated"] is None and other["data_freshness"] == "stale"
    assert forum["total_locations"] == 2 and forum["current_locations"] == 1
    assert forum["system_avg_utilization"] == 90.0 and forum["system_status"] == "system_overloaded"


def test_audit_row_counts(spark, tiny):
    from occulake.sources.tables import read_raw_readings
    audit = B.quality_audit(read_raw_readings(spark, tiny)).first()
    raw = spark.read.parquet(f"{tiny}/raw_readings.parquet")
    assert audit["total_records_received"] == raw.count()
    assert audit["unique_locations"] == raw.where(F.col("location").isNotNull()).select("location").distinct().count()
    assert audit["quality_rating"] in {"Excellent", "Good", "Fair", "Poor"}


def test_bronze_load_rerun_leaves_table_unchanged(spark, tiny, tmp_path):
    target = str(tmp_path / "bronze")
    first = sorted(map(tuple, B.bronze_readings_load(spark, tiny, target=target).collect()))
    again = sorted(map(tuple, B.bronze_readings_load(spark, tiny, target=target).collect()))
    assert first == again
    assert len({r[0] for r in first}) == len(first)


def test_refresh_resumes_after_a_failure_and_later_takes_new_readings(spark, tmp_path, monkeypatch):
    from occulake.plans.medallion import LAYERS, refresh
    reading = lambda minute, spaces: dict(location="Forum Vest", available_spaces=spaces, timestamp=f"2025-11-30T11:{minute}:00")
    data, root = str(tmp_path), str(tmp_path / "m")
    _raw(spark, [reading("10", "35")]).write.parquet(f"{data}/raw_readings.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(S, "occupancy_facts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh(spark, data, root)
    loads = []
    monkeypatch.setattr(B, "load_bronze", lambda *a, load=B.load_bronze: (loads.append(1), load(*a)))
    rows = lambda: {r["table_name"]: r["rows"] for r in refresh(spark, data, root).collect()}
    assert rows() == dict.fromkeys(LAYERS, 1) and not loads
    assert rows() == dict.fromkeys(LAYERS, 1) and len(loads) == 1
    _raw(spark, [reading("25", "40")]).write.mode("append").parquet(f"{data}/raw_readings.parquet")
    assert rows() == dict.fromkeys(LAYERS, 1) | {"bronze_readings_load": 2, "silver_occupancy_facts": 2}


def test_corrected_reading_leaves_one_fact(spark, tmp_path):
    target = str(tmp_path / "facts")
    for spaces in ("35", "70"):
        bronze = B.bronze_table(_raw(spark, [dict(location="Forum Vest", available_spaces=spaces, timestamp="2025-11-30T11:10:00")]))
        S.load_facts(spark, S.occupancy_facts(bronze, S.location_entities(bronze)), target)
    assert [r["available_spaces"] for r in S.read_facts(spark, target).collect()] == [70]


def test_time_bounds_keep_whole_minutes(spark):
    at = lambda time, spaces, landed: dict(location="Forum Vest", available_spaces=spaces, timestamp=f"2025-11-30T{time}",
                                           ingestion_timestamp=f"2025-11-30T13:00:0{landed}.000000")
    raw = _raw(spark, [at("11:00:40", "1", 0), at("11:00:10", "2", 1), at("12:00:00", "3", 0), at("12:00:20", "4", 1), at("12:01:00", "5", 0), at("10:59:59", "6", 0)])
    since, until = (F.to_timestamp(F.lit(f"2025-11-30 {t}")) for t in ("11:00:30", "12:00:00"))
    assert sorted(r["available_spaces_int"] for r in B.bronze_table(raw, since, until).collect()) == [2, 4]


def test_label_checks_count_contradictions(spark):
    from occulake.plans.quality import label_checks
    bronze = spark.createDataFrame([(dt.datetime(2019, 12, 31),), (dt.datetime(2025, 1, 1),)], "recorded_timestamp timestamp")
    report = spark.createDataFrame([
        (95.0, "Critical - At Capacity", "Consider Capacity Expansion", 3, 0),
        (100.0, "Critical - At Capacity", "Consider Capacity Expansion", 0, 0),
        (90.0, "High - Near Capacity", "Monitor Performance", 0, 0),
        (10.0, "Very Low - Significant Opportunity", "Address Peak Hour Constraints", 0, 0),
    ], "avg_utilization_pct double, utilization_status string, operational_recommendation string, at_capacity_count long, peak_constraint_count long")
    assert {r["check_name"]: r["failures"] for r in label_checks(bronze, report).collect()} == {
        "bronze_before_feed": 1, "report_status_mismatch": 1, "report_advice_unfounded": 2}


def test_approx_daily_locations_within_five_percent(spark, sf001):
    from occulake.plans import reports as RP
    from occulake.sources.tables import read_raw_readings
    bronze = B.bronze_table(read_raw_readings(spark, sf001))
    approx = {r["recorded_date"]: (r["readings"], r["approx_locations"])
              for r in RP.approx_daily_locations(bronze).collect()}
    exact = {r["recorded_date"]: (r["readings"], r["n"]) for r in bronze.groupBy("recorded_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.lower(F.trim("location"))).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, (readings, n) in exact.items():
        assert approx[day][0] == readings
        assert abs(approx[day][1] - n) <= 0.05 * n


def test_count_and_show_lists_every_record(spark):
    from occulake.plans.legacy import count_and_show
    staged = spark.createDataFrame([(2, None, 4, "x"), (1, "B ", None, "y")], "parking_record_id long, parking_location string, available_spaces int, z string")
    assert [tuple(r) for r in count_and_show(staged).collect()] == [(1, "B ", None, 2), (2, None, 4, 2)]
