"""Keyed upsert into a Parquet table folder, rewriting only touched partitions.

Plain Parquet tables have no MERGE. An upsert here reads only the target
partitions the batch touches (its own partitions, plus the old partition of
any key that moves), drops the target rows whose key is in the batch, adds the
batch rows, stages the result in a new folder and then overwrites exactly
those partitions with dynamic partition overwrite. Tables without partitions,
and whole tables, are written beside the old one and swapped in by name when
complete; a swap that stops halfway is completed by the next access. A failed write so leaves the target as it was, and re-running a batch
rewrites the same rows (idempotent).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occulake.operators.latest import latest_per_key
from occulake.session import work_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table. If a replacement of it has stopped between its two
    renames, the new table, which is complete by then, is put in place first."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return True
    if not fs.exists(hpath.getParent()):
        return False
    beside = {st.getPath().getName() for st in fs.listStatus(hpath.getParent())}
    for name in beside:
        table, _, version = name.rpartition(".new-")
        if table == hpath.getName() and f"{table}.replaced-{version}" in beside:
            _rename(spark, f"{path}.new-{version}", path)
            return True
    return False


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column, from the folder names (no data read)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix = f"{column}="
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and "__HIVE_DEFAULT_PARTITION__" not in name:
            out.append(name[len(prefix):])
    return out


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def clustered(df: DataFrame, partition_by: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rebalance rows by the partition column before a partitioned write.

    Adaptive execution hash-partitions by the column, splits a partition
    that is too large into several tasks and coalesces small ones, so each
    task writes few partition folders (not one file per partition per task)
    and a very large date still spreads over tasks. No sampling pass over
    the input is needed, unlike range partitioning.
    """
    return df.hint("rebalance", partition_by)


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                mode: str = "overwrite", keys: Sequence[str] = (), dealt: bool = False) -> None:
    """Write a table. Overwriting swaps: the old table stays in place until the
    new one is complete. It is then kept beside it under a name of its own, or
    removed if this process has written it as a whole. Rows that lie together by
    ``partition_by`` already (``dealt``) are not shuffled again."""
    swap = mode == "overwrite" and table_exists(df.sparkSession, path)
    version = uuid.uuid4().hex[:12]
    w = (clustered(df, partition_by, keys) if partition_by and not dealt else df).write.mode("append" if swap else mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(f"{path}.new-{version}" if swap else path)
    if swap:
        _rename(df.sparkSession, path, f"{path}.replaced-{version}")
        _rename(df.sparkSession, f"{path}.new-{version}", path)
        if path in _written_whole:
            old = df.sparkSession._jvm.org.apache.hadoop.fs.Path(f"{path}.replaced-{version}")
            old.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(old, True)
    if mode == "overwrite":
        _written_whole.add(path)


#: Tables whose present content this process has written.
_written_whole: set[str] = set()


def _rename(spark: SparkSession, source: str, target: str) -> None:
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    if not old.getFileSystem(spark._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"{source} cannot be renamed to {target}")


def overwrite_partitions(spark: SparkSession, staging: str, schema: T.StructType, target: str,
                         partition_by: str, touched: Iterable) -> None:
    """Replace the ``touched`` partitions of ``target`` by those of ``staging``."""
    replace_partitions(read_table(spark, staging, schema), target, partition_by, touched, partition_values(spark, staging, partition_by))


def replace_partitions(rows: DataFrame, target: str, partition_by: str, touched: Iterable, filled: Iterable) -> None:
    """Replace the ``touched`` partitions of ``target`` by ``rows``, which must not be read from it.

    A touched partition that is not ``filled`` by any row is overwritten with none:
    dynamic overwrite alone would leave its old rows in place.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(target)
    vacated = {str(v) for v in touched} & set(partition_values(spark, target, partition_by))
    empty = spark.createDataFrame([], T.StructType([f for f in rows.schema if f.name != partition_by]))
    for value in vacated - {str(v) for v in filled}:
        empty.write.mode("overwrite").parquet(f"{target}/{partition_by}={value}")


def materialize(df: DataFrame, label: str, partition_by: str | None = None, dealt: bool = False) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and
    read it back: later branches scan the written table instead of
    recomputing the plan, and the lineage is cut there."""
    spark = df.sparkSession
    path = work_dir(spark, label)
    write_table(df, path, partition_by, dealt=dealt)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def upsert(spark: SparkSession, target: str, batch: DataFrame, keys: Sequence[str],
           partition_by: str | None = None, keys_can_move: bool = False,
           order: Sequence[str] = ()) -> None:
    """Merge ``batch`` (one row per key) into the table at ``target``.

    Matched rows are replaced by the batch row, new keys are inserted, other
    rows stay. With ``order``, the row greatest in these columns wins instead, so
    that batches may arrive in any order. With ``partition_by`` only touched partitions are read (the
    scan is pruned to their folders) and rewritten. When a key's partition can change between
    loads (``keys_can_move``), the target is also searched for the batch's
    keys so their old rows are removed; tables whose key fixes the partition
    (a reading key embeds its date) skip that full search.
    """
    keys = list(keys)
    if not table_exists(spark, target):
        write_table(batch, target, partition_by, mode="overwrite", keys=keys)
        return
    schema = batch.schema
    existing = read_table(spark, target, schema)
    batch = materialize(batch, "merge-batch")
    batch_keys = batch.select(*keys).distinct()
    values = []
    if partition_by:
        touched = batch.select(partition_by)
        if keys_can_move:
            touched = touched.unionByName(existing.join(batch_keys, keys, "left_semi").select(partition_by))
        # One value per touched partition (bounded by the partition count):
        # filtering on them prunes the scan to those partition folders.
        values = [r[0] for r in touched.distinct().collect()]
        scope = existing.where(F.col(partition_by).isin(values))
    else:
        scope = existing
    if order:
        batch = latest_per_key(scope.join(batch_keys, keys, "left_semi").unionByName(batch), keys, order)
    merged = scope.join(batch_keys, keys, "left_anti").unionByName(batch)
    if partition_by:
        staging = work_dir(spark, "merge-staging")
        write_table(merged, staging, partition_by, keys=keys)
        overwrite_partitions(spark, staging, schema, target, partition_by, values)
    else:
        write_table(merged, target)


def append(df: DataFrame, target: str, partition_by: str | None = None) -> None:
    write_table(df, target, partition_by, mode="append")


def record(df: DataFrame, log: str) -> DataFrame:
    """Append what a run has to report to a log table; return only these rows."""
    rows = materialize(df, "log-rows")
    append(rows, log)
    return rows
