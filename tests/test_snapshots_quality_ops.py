"""Snapshot diffs, quality scores, retention and log parsing on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from occulake.plans import operations as O
from occulake.plans import quality as Q
from occulake.plans import retention as RT
from occulake.plans import snapshots as SN
from occulake.sources.tables import AVAILABILITY_SNAPSHOTS, CLEANUP_AUDIT, RETENTION_POLICIES, STORED_FILES

T0 = dt.datetime(2025, 10, 1, 8, 0)


def _snap(spark, rows):
    out = [(h, "58.9,5.7", a, 100, T0, "feed", T0 + dt.timedelta(minutes=5 * r), f"SNAP_{r:02d}")
           for r, h, a in rows]
    return spark.createDataFrame(out, AVAILABILITY_SNAPSHOTS)


def test_changes_between_rounds(spark):
    snap = _snap(spark, [(1, "A", 10), (1, "B", 20), (2, "A", 15), (2, "C", 5), (3, "A", 15), (3, "C", None)])
    got = sorted((r["pipeline_run_id"], r["parking_house_name"], r["change_type"], r["change"], r["previous_run_id"])
                 for r in SN.changes(snap).collect())
    assert got == [
        ("SNAP_01", "A", "new", None, None), ("SNAP_01", "B", "new", None, None),
        ("SNAP_02", "A", "changed", 5, "SNAP_01"), ("SNAP_02", "B", "removed", None, "SNAP_01"),
        ("SNAP_02", "C", "new", None, "SNAP_01"),
    ]
    dec = {r["pipeline_run_id"]: r for r in SN.decisions(snap).collect()}
    assert dec["SNAP_01"]["change_type"] == "baseline" and dec["SNAP_01"]["changed_locations"] == 2
    assert dec["SNAP_02"]["should_process"] and dec["SNAP_02"]["recommendations"] == ["New locations detected"]
    assert not dec["SNAP_03"]["has_changes"] and not dec["SNAP_03"]["should_process"]
    assert dec["SNAP_03"]["recommendations"] == [
        "No significant changes - consider reducing processing frequency"]


def test_snapshot_view_status(spark):
    rows = [("H", " 58.9 , 5.7 ", a, t, T0, "feed", T0, "SNAP_01") for a, t in
            [(0, 100), (10, 100), (50, 100), (51, 100), (None, 100), (5, 0), (5, None)]]
    got = [(r["availability_status"], r["data_quality_status"], r["occupancy_percentage"], r["latitude"])
           for r in SN.snapshot_view(spark.createDataFrame(rows, AVAILABILITY_SNAPSHOTS)).collect()]
    assert [g[0] for g in got] == ["full", "almost_full", "moderate", "available", "available", "available",
                                   "available"]
    assert [g[1] for g in got] == ["valid", "valid", "valid", "valid", "invalid", "invalid", "invalid"]
    assert got[4][2] is None and got[5][2] == 0.0 and got[0][3] == "58.9"


def test_completeness_and_uniqueness(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "y")], "my_id string, v string")
    comp = {r["column_name"]: r for r in Q.completeness("t", df).collect()}
    assert abs(comp["my_id"]["completeness"] - 2 / 3) < 1e-12 and comp["*"]["passed"] is False
    empty = Q.completeness("e", spark.createDataFrame([], "a string")).collect()
    assert {r["column_name"]: r["completeness"] for r in empty} == {"a": 1.0, "*": 1.0}
    u = Q.uniqueness("t", df).first()
    assert u["key_column"] == "my_id" and u["score"] == 0.333 and u["status"] == "fail"
    assert Q.uniqueness("n", spark.createDataFrame([("q",)], "v string")).first()["score"] == 0.5


def test_freshness_score_pieces(spark):
    hours = [0.5, 12.0, 96.0, 400.0]
    df = spark.createDataFrame([(h,) for h in hours], "h double")
    got = [r[0] for r in df.select(Q.freshness_score(F.col("h"))).collect()]
    assert got == [1.0, 1 - 0.3 * 12 / 24, 0.7 - 0.4 * 72 / 144, 0.0]


def _files(spark, rows):
    return spark.createDataFrame([(p, 100, c, s, "pipe", s == "completed") for p, c, s in rows], STORED_FILES)


def _policies(spark):
    t = dt.datetime(2025, 8, 2)
    return spark.createDataFrame([("pipeline_operations", 30, True, "ops", t, t),
                                  ("failed_operations", 45, True, "failed", t, t)], RETENTION_POLICIES)


def test_retention_reasons(spark):
    files = _files(spark, [
        ("/a/1.json", "2025-12-01T00:00:00", "completed"),       # age 0
        ("/a/2.json", "2025-10-01T00:00:00Z", "completed"),      # 61 days
        ("/a/3.json", "2025-10-20T00:00:00.000000", "failed"),   # 42 days, failed rule never saves
        ("/a/4.json", "2025-11-10T00:00:00", "failed"),          # 21 days
        ("/a/5.json", "yesterday", "completed"),                 # unparseable
        ("/a/6.json", None, "completed"),
    ])
    got = {r["file_path"]: (r["age_days"], r["should_delete"], r["reason"])
           for r in RT.retention_decisions(files, _policies(spark)).collect()}
    assert got["/a/1.json"] == (0, False, "Unable to determine age")
    assert got["/a/2.json"] == (61, True, "Older than 30 days")
    assert got["/a/3.json"] == (42, True, "Older than 30 days")
    assert got["/a/4.json"] == (21, False, "Failed operation within 45 day retention")
    assert got["/a/5.json"] == (999, True, "Older than 30 days")
    assert got["/a/6.json"] == (None, False, "Unable to determine age")


def test_retention_apply_twice(spark, tmp_path):
    files_path, audit_path = str(tmp_path / "files"), str(tmp_path / "audit")
    _files(spark, [("/a/1.json", "2025-01-01T00:00:00", "completed"),
                   ("/a/2.json", "2025-11-30T00:00:00", "completed")]).write.parquet(files_path)
    spark.createDataFrame([(7, "temp_files", "manual", 1, 10, dt.datetime(2025, 1, 1), "ops")],
                          CLEANUP_AUDIT).write.parquet(audit_path)
    dry = RT.apply_retention(spark, files_path, _policies(spark), audit_path, dry_run=True).first()
    assert dry["files_deleted"] == 1 and spark.read.parquet(files_path).count() == 2
    RT.apply_retention(spark, files_path, _policies(spark), audit_path, dry_run=False)
    second = RT.apply_retention(spark, files_path, _policies(spark), audit_path, dry_run=False).first()
    assert second["files_deleted"] == 0 and second["space_freed_bytes"] == 0
    assert [r["file_path"] for r in spark.read.parquet(files_path).collect()] == ["/a/2.json"]
    audit = sorted((r["id"], r["records_deleted"]) for r in spark.read.parquet(audit_path).collect())
    assert audit == [(7, 1), (8, 1), (9, 0)]


def test_policy_update(spark):
    got = {r["data_type"]: r for r in RT.update_policy(_policies(spark), "failed_operations", 60, False,
                                                       "2025-12-01 00:00:00").collect()}
    assert got["failed_operations"]["retention_days"] == 60 and not got["failed_operations"]["enabled"]
    assert got["failed_operations"]["found"] and got["pipeline_operations"]["retention_days"] == 30
    missing = RT.update_policy(_policies(spark), "nothing", 1).collect()
    assert not missing[0]["found"] and sorted(r["retention_days"] for r in missing) == [30, 45]


def test_run_log_parsing(spark):
    # Made-up log lines, including a truncated one and an empty one.
    lines = spark.createDataFrame([
        ('{"type": "run", "pipeline_id": "p", "status": "failed", "timestamp": "2025-10-01T08:00:00"}',),
        ('{"type": "run", "pipeline_id": "p", "status": "success", "timestamp": "2025-10-01T09:00:00"}',),
        ('{"type": "run", "pipeline_id": "p", "sta',), ("",), ('{"type": "test"}',),
    ], "line string")
    summary = {(r["type"], r["pipeline_id"]): r for r in O.log_summary(lines).collect()}
    run = summary[("run", "p")]
    assert run["events"] == 2 and run["error_events"] == 1 and run["bad_lines"] == 2
    assert run["last_event_at"] == dt.datetime(2025, 10, 1, 9, 0)
    assert summary[("test", None)]["last_event_at"] is None
    tail = O.tail(lines, 1).collect()
    assert len(tail) == 1 and tail[0]["status"] == "success" and tail[0]["position"] == 1


def test_routing_and_formats(spark):
    log = spark.createDataFrame([(1.0, "b", "in/Occupancy_2025.CSV"), (2.0, "b", "in/weather.xlsx"),
                                 (3.0, "b", "in/traffic/flow"), (4.0, "b", "x.parq")],
                                "timestamp double, bucket string, key string")
    got = [(r["route"], r["format"], r["supported"]) for r in O.route_files(log).collect()]
    assert got == [("parking_data", "csv", True), ("weather_data", "excel", False),
                   ("traffic_data", None, False), (None, "parquet", True)]
