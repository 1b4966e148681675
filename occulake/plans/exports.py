"""Report export as CSV with a header, read back with the report's types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from occulake.plans import gold as G
from occulake.session import work_dir
from occulake.sources.formats import read_csv, write_csv

EXPORT_COLUMNS = ["recorded_date", "location_key", "avg_utilization_pct",
                  "operational_recommendation", "overall_performance_score"]


def export_report(report: DataFrame, folder: str) -> DataFrame:
    """Write the report columns as CSV and return the rows read back."""
    out = report.select(*EXPORT_COLUMNS)
    write_csv(out, folder)
    return read_csv(report.sparkSession, folder, out.schema)


def report_csv_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or work_dir(spark, "report_csv")
    return export_report(G.report_frame(spark, data_dir), folder)
