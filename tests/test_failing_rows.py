"""Rows behind failed checks, and input that cannot be read."""

from pyspark.sql import functions as F

from occulake.plans import gold as G
from occulake.plans import operations as O
from occulake.plans import quality as Q
from occulake.plans.silver import silver_inputs
from occulake.sources import formats


def test_as_many_rows_as_failures(spark, tiny, tmp_path):
    found = Q.dq_failing_rows(spark, tiny, target=str(tmp_path / "rows"))
    rows = {r.check_name: r["count"] for r in found.groupBy("check_name").count().collect()}
    bronze, locations, facts = silver_inputs(spark, tiny, also=["merge_key"])
    report = G.performance_report(facts, locations)
    no_insights = spark.createDataFrame([], "recommendation string, avg_utilization_rate double")
    checks = Q.check_suite(bronze, locations, facts, report).union(Q.consistency_checks(bronze, locations, facts, report, no_insights))
    assert rows == {r.check_name: r.failures for r in checks.collect() if r.failures} and len(rows) > 4
    assert found.where("detail is null or record_key is null").count() == 0 and found.count() == found.select("check_name", "record_key").distinct().count()
    assert {p.name for p in (tmp_path / "rows").iterdir() if p.is_dir()} == {f"check_name={name}" for name in rows}


def test_repeated_keys_and_orphans_are_listed(spark):
    """Rows that the pipeline itself never makes."""
    day = F.lit("2025-11-30").cast("date").alias("recorded_date")
    typed = lambda rows, columns: spark.createDataFrame(rows, columns).select("*", day)
    bronze = typed([("k", "Torget", None, 5, 58.9, 5.7)] * 2, "merge_key string, location string, recorded_timestamp timestamp, available_spaces_int int, latitude_double double, longitude_double double")
    facts = typed([("o", "gone", None, 50.0, True, 12)], "occupancy_key string, location_key string, recorded_timestamp timestamp, utilization_percentage double, is_peak_hour boolean, recorded_hour int")
    locations = spark.createDataFrame([], "location_key string, location_category string, latitude double, longitude double, estimated_capacity int")
    report = typed([], "location_key string, avg_utilization_pct double, utilization_status string, operational_recommendation string, at_capacity_count long, peak_constraint_count long, overall_performance_score double")
    found = sorted((r.check_name, r.record_key) for r in Q.failing_rows(bronze, locations, facts, report).collect())
    assert found == [("bronze_duplicate_key", "k"), ("bronze_null_fields", "k"), ("bronze_null_fields", "k"), ("facts_orphan", "o"), ("facts_peak_mismatch", "o"), ("facts_sparse_day", "gone_2025-11-30")]


def test_unreadable_lines_and_files_are_kept_aside(spark, tmp_path):
    """The log lines and files are made up."""
    lines = ['{"type": "run", "status": "failed"}', '{"type": "ru', "", "[]"]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(str(tmp_path / "run_events.parquet"))
    summary = O.run_log_summary(spark, str(tmp_path), str(tmp_path / "lines")).collect()
    kept = {r.line for r in spark.read.parquet(str(tmp_path / "lines")).collect()}
    assert [(r.events, r.bad_lines) for r in summary] == [(1, len(kept))] and kept >= set(lines[1:3])
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.avro").write_bytes(b"not read")
    (tmp_path / "landing" / "b.csv").write_text("location,available_spaces\nTorget,5\n")
    formats.ingest_landing_folder(spark, str(tmp_path / "landing"), str(tmp_path / "rejects"))
    assert [(r.path.rpartition("/")[2], r.reason.partition(":")[0]) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [("a.avro", "unsupported format")]
