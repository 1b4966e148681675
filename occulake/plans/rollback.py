"""Take a faulty data source back out of the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.operators.merge import materialize
from occulake.operators.versions import publish, read_version, versions
from occulake.plans import bronze as B
from occulake.session import prepare, work_dir
from occulake.sources.tables import read_raw_readings


def picks_by_side(raw: DataFrame, source: str) -> DataFrame:
    """Per merge key the reading that bronze would pick from ``source`` alone
    (faulty) and from all others alone (others); null where a side sent none.
    The greater of the two is what bronze picks from all."""
    keyed, theirs = B.keyed_readings(raw), F.col("data_source").eqNullSafe(source)
    row = F.struct(*B.DEDUP_ORDER, *[c for c in keyed.columns if c not in (*B.DEDUP_ORDER, "merge_key")])
    return keyed.groupBy("merge_key").agg(F.max(F.when(theirs, row)).alias("faulty"), F.max(F.when(~theirs, row)).alias("others"))


def bronze_rows(picks: DataFrame, pick: str) -> DataFrame:
    """The bronze rows of one pick per merge key, as an expression over `picks_by_side`."""
    return B.with_twins(picks.select("merge_key", F.expr(pick).alias("row")).where("row is not null").select("merge_key", "row.*"))


def changed_readings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Readings that ``after`` lacks (removed) or holds with other values (restored)."""
    row = lambda frame, name: frame.select("merge_key", F.struct(*B.BRONZE_COLUMNS).alias(name))
    both = row(before, "old").join(row(after, "new"), "merge_key", "left").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(
        "merge_key", "old.recorded_date", F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("action"),
        F.col("old.available_spaces_int").alias("spaces_before"), F.col("new.available_spaces_int").alias("spaces_after"),
        F.col("old.pipeline_run_id").alias("run_before"), F.col("new.pipeline_run_id").alias("run_after"))


def bronze_source_rollback(spark: SparkSession, data_dir: str, source: str = "manual_upload", table: str | None = None) -> DataFrame:
    """Publish the bronze table without ``source`` and list what that changed. The
    version before stays readable; a table without versions is loaded first.

    Only readings that the source has delivered can change: they are picked again
    from what the others sent, all other rows are taken over as they are.
    """
    prepare(spark)
    table = table or work_dir(spark, "bronze-versions")
    picks = materialize(picks_by_side(read_raw_readings(spark, data_dir), source), "picks-by-side")
    touched = picks.where("faulty is not null")
    restored = bronze_rows(touched, "others")
    if versions(spark, table):
        stored = read_version(spark, table)
        before = stored.join(touched.select("merge_key"), "merge_key", "left_semi")
        after = stored.join(touched.select("merge_key"), "merge_key", "left_anti").unionByName(restored.select(*stored.columns))
    else:
        publish(bronze_rows(picks, "greatest(faulty, others)"), table, "recorded_date")
        before, after = bronze_rows(touched, "greatest(faulty, others)"), bronze_rows(picks, "others")
    changes = materialize(changed_readings(before, restored), "changed-readings")
    publish(after, table, "recorded_date")
    return changes
