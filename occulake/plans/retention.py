"""Retention of stored operation files: report, apply, audit statistics and
policy updates.

Policies are a small fixed table (one row per data type); the two retention
periods a decision needs are pulled into one row and attached to every file
with a broadcast of that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.operators.merge import table_exists, write_table
from occulake.session import AS_OF_DEFAULT, prepare, work_dir
from occulake.sources.tables import CLEANUP_AUDIT, RETENTION_POLICIES, STORED_FILES, read_table

OPERATIONS_TYPE = "pipeline_operations"
FAILED_TYPE = "failed_operations"
# Age given to a file whose creation time is present but unreadable.
UNPARSEABLE_AGE = 999

REPORT_COLUMNS = ["file_path", "pipeline_name", "status", "file_size", "age_days", "should_delete",
                  "reason"]


def file_ages(files: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    created = P.iso_created_at("created_at")
    days = F.floor(
        (F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros(created)) / 86_400_000_000
    ).cast("int")
    age = F.when(F.col("created_at").isNull(), F.lit(None).cast("int")).when(
        created.isNull(), F.lit(UNPARSEABLE_AGE)).otherwise(days)
    return files.withColumn("age_days", age)


def policy_periods(policies: DataFrame) -> DataFrame:
    """One row: retention days of the operations and failed-operations policies."""
    return policies.agg(
        F.max(F.when(F.col("data_type") == OPERATIONS_TYPE, F.col("retention_days"))).alias("_r"),
        F.max(F.when(F.col("data_type") == FAILED_TYPE, F.col("retention_days"))).alias("_f"),
    )


def retention_decisions(files: DataFrame, policies: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Whether each file is expired, with its age and the reason."""
    aged = file_ages(files, as_of).withColumn("_one", F.lit(1))
    periods = policy_periods(policies).withColumn("_one", F.lit(1))
    j = aged.join(F.broadcast(periods), "_one")
    age, r, f = F.col("age_days"), F.col("_r"), F.col("_f")
    delete = age.isNotNull() & (age != 0) & r.isNotNull() & (age > r)
    reason = (
        F.when(age.isNull() | (age == 0), F.lit("Unable to determine age"))
        .when(delete, F.concat(F.lit("Older than "), r.cast("string"), F.lit(" days")))
        .when((F.col("status") == "failed") & f.isNotNull() & (age <= f),
              F.concat(F.lit("Failed operation within "), f.cast("string"), F.lit(" day retention")))
        .otherwise(F.lit("Within retention period"))
    )
    return j.select("file_path", "pipeline_name", "status", "file_size", "age_days",
                    F.coalesce(delete, F.lit(False)).alias("should_delete"), reason.alias("reason"))


def retention_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    prepare(spark)
    return retention_decisions(read_table(spark, data_dir, "stored_files"),
                               read_table(spark, data_dir, "retention_policies"), as_of)


def apply_retention(spark: SparkSession, files_path: str, policies: DataFrame, audit_path: str,
                    as_of: str = AS_OF_DEFAULT, dry_run: bool = True,
                    cleanup_type: str = "automatic", executed_by: str = "system") -> DataFrame:
    """Remove expired files from the stored set and append one audit row.

    ``files_path`` and ``audit_path`` are tables this library maintains. With
    ``dry_run`` nothing is written. The summary row is computed once and
    returned as a small materialised frame.
    """
    files = spark.read.schema(STORED_FILES).parquet(files_path)
    decided = retention_decisions(files, policies, as_of)
    expired = decided.where(F.col("should_delete")).select("file_path")
    summary = decided.agg(
        F.count(F.lit(1)).alias("files_scanned"),
        F.count_if("should_delete").alias("files_deleted"),
        F.coalesce(F.sum(F.when(F.col("should_delete"), F.col("file_size"))), F.lit(0))
        .cast("long").alias("space_freed_bytes"),
    ).first()
    if not dry_run:
        write_table(files.join(expired, "file_path", "left_anti"), files_path)
        audit = spark.read.schema(CLEANUP_AUDIT).parquet(audit_path)
        next_id = (audit.agg(F.max("id")).first()[0] or 0) + 1
        row = spark.createDataFrame(
            [(next_id, OPERATIONS_TYPE, cleanup_type, int(summary["files_deleted"]),
              int(summary["space_freed_bytes"]), executed_by)],
            "id long, data_type string, cleanup_type string, records_deleted int, "
            "space_freed_bytes long, executed_by string",
        ).withColumn("executed_at", F.to_timestamp(F.lit(as_of)))
        row.select(*[f.name for f in CLEANUP_AUDIT.fields]).write.mode("append").parquet(audit_path)
    return spark.createDataFrame(
        [(OPERATIONS_TYPE, int(summary["files_scanned"]), int(summary["files_deleted"]),
          int(summary["space_freed_bytes"]), dry_run)],
        "data_type string, files_scanned long, files_deleted long, space_freed_bytes long, "
        "dry_run boolean",
    )


def copy_state(spark: SparkSession, data_dir: str, folder: str) -> tuple[str, str]:
    """Copy the stored-file set and cleanup audit into tables under ``folder``."""
    files_path, audit_path = f"{folder}/stored_files", f"{folder}/cleanup_audit"
    if not table_exists(spark, files_path):
        write_table(read_table(spark, data_dir, "stored_files"), files_path)
    if not table_exists(spark, audit_path):
        write_table(read_table(spark, data_dir, "cleanup_audit"), audit_path)
    return files_path, audit_path


def retention_apply(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                    dry_run: bool = True, cleanup_type: str = "automatic",
                    executed_by: str = "system", state_dir: str | None = None) -> DataFrame:
    """Apply retention to a working copy of the stored set (dry run by default)."""
    prepare(spark)
    state_dir = state_dir or work_dir(spark, "retention_state")
    files_path, audit_path = copy_state(spark, data_dir, state_dir)
    return apply_retention(spark, files_path, read_table(spark, data_dir, "retention_policies"),
                           audit_path, as_of, dry_run, cleanup_type, executed_by)


def cleanup_stats(policies: DataFrame, audit: DataFrame) -> DataFrame:
    """Per policy: settings, last cleanup and totals from the audit log."""
    per_type = audit.groupBy("data_type").agg(
        F.max("executed_at").alias("last_cleanup"),
        F.sum("records_deleted").alias("_cleaned"),
        F.sum("space_freed_bytes").alias("_saved"),
    )
    j = policies.join(per_type, "data_type", "left")
    return j.select(
        "data_type", "retention_days", "enabled", "last_cleanup",
        F.coalesce(F.col("_cleaned"), F.lit(0)).cast("long").alias("total_cleaned"),
        F.coalesce(F.col("_saved"), F.lit(0)).cast("long").alias("space_saved"),
    )


def retention_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return cleanup_stats(read_table(spark, data_dir, "retention_policies"),
                         read_table(spark, data_dir, "cleanup_audit"))


def update_policy(policies: DataFrame, data_type: str, retention_days: int, enabled: bool = True,
                  as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The policy table after updating one data type, with a ``found`` flag."""
    hit = F.col("data_type") == F.lit(data_type)
    found = policies.agg(F.count_if(hit).alias("_hits")).select((F.col("_hits") > 0).alias("found"))
    updated = policies.select(
        "data_type",
        F.when(hit, F.lit(retention_days)).otherwise(F.col("retention_days")).cast("int").alias("retention_days"),
        F.when(hit, F.lit(enabled)).otherwise(F.col("enabled")).alias("enabled"),
        "description", "created_at",
        F.when(hit, F.to_timestamp(F.lit(as_of))).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    # ``found`` is a single row.
    return updated.withColumn("_one", F.lit(1)).join(
        F.broadcast(found.withColumn("_one", F.lit(1))), "_one").drop("_one")


def retention_policy_upsert(spark: SparkSession, data_dir: str, data_type: str = OPERATIONS_TYPE,
                            retention_days: int = 45, enabled: bool = True,
                            as_of: str = AS_OF_DEFAULT, target: str | None = None) -> DataFrame:
    """Update one policy and write the updated policy table."""
    prepare(spark)
    out = update_policy(read_table(spark, data_dir, "retention_policies"), data_type,
                        retention_days, enabled, as_of)
    target = target or work_dir(spark, "retention_policies")
    write_table(out.drop("found"), target)
    found = out.select("found").limit(1)
    return spark.read.schema(RETENTION_POLICIES).parquet(target).withColumn("_one", F.lit(1)).join(
        F.broadcast(found.withColumn("_one", F.lit(1))), "_one").drop("_one")
