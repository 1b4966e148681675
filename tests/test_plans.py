"""Plan shape: one scan per table for the column profile, pruned reads."""

from occulake.plans import legacy as L
from occulake.plans import medallion
from occulake.plans import quality as Q
from occulake.plans import reports
from occulake.session import TABLES_SETTING
from occulake.sources.tables import INPUT_TABLES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_completeness_scans_each_table_once(spark, tiny):
    plan = _plan(Q.dq_completeness(spark, tiny))
    for name in INPUT_TABLES:
        assert plan.count(f"{name}.parquet") == 1, name


def test_daily_metrics_reads_only_needed_columns(spark, tiny):
    plan = _plan(L.legacy_daily_metrics(spark, tiny))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    for unused in ("latitude", "longitude", "data_source", "pipeline_run_id", "ingestion_timestamp"):
        assert unused not in schema, unused
    for used in ("location", "available_spaces", "timestamp"):
        assert used in schema, used


def test_table_scores_scan_each_table_once(spark, tiny):
    plan = _plan(Q.dq_table_scores(spark, tiny))
    for name in INPUT_TABLES:
        assert plan.count(f"{name}.parquet") == 1, name


def test_reports_read_refreshed_tables(spark, tiny, tmp_path):
    jobs = [reports.location_utilization_summary, reports.daily_trend_7d, reports.report_last_30_days, reports.window_average_spaces,
            reports.hourly_time_series_24h]
    rows = lambda frame: sorted(map(str, frame.collect()))
    built = [rows(job(spark, tiny)) for job in jobs]
    medallion.refresh(spark, tiny, str(tmp_path))
    spark.conf.set(TABLES_SETTING, str(tmp_path))
    try:
        for job, expected in zip(jobs, built):
            frame = job(spark, tiny)
            assert "raw_readings" not in _plan(frame)
            assert rows(frame) == expected, job.__name__
    finally:
        spark.conf.unset(TABLES_SETTING)
