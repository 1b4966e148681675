"""Running totals in a global order, distributed.

Rows are range-partitioned by the order, each partition computes its local
running sums, and a prefix sum over the per-partition totals (one small row
per partition) shifts them into global running sums. The same trick as
``numbering.dense_ids``; a window without a partition key would instead move
every row into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occulake.session import checkpoint_root


def running_totals(df: DataFrame, order: Sequence[Column], sums: Mapping[str, Column],
                   position: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add one running-sum column per entry of ``sums`` (and a 1-based position)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = {f"_v{i}": c for i, c in enumerate(sums.values())}
    ranged = (
        df.withColumns(values)
        .repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({k: F.sum(k).over(local_w) for k in values})
    local = local.withColumn("_pos", F.count(F.lit(1)).over(local_w))
    totals = ranged.groupBy("_part").agg(
        *[F.sum(k).alias(k) for k in values], F.count(F.lit(1)).alias("_pos")
    )
    # One row per partition: this window is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"{k}_off") for k in [*values, "_pos"]],
    )
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumns({
        name: F.col(k) + F.col(f"{k}_off") for name, k in zip(sums.keys(), values.keys())
    })
    if position:
        out = out.withColumn(position, F.col("_pos") + F.col("_pos_off"))
    drop = ["_part", "_pos", "_pos_off", *values, *[f"{k}_off" for k in values]]
    return out.drop(*drop)


def prefix_max(df: DataFrame, order: Sequence[Column], value: Column, out: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = maximum of ``value`` over all rows strictly before each row.

    Distributed like ``running_totals``: a local exclusive maximum per range
    partition, combined with the maximum of all earlier partitions (one small
    row per partition). Null for the first row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_v", value)
        .repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before_in_part = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_v").over(before_in_part))
    per_part = ranged.groupBy("_part").agg(F.max("_v").alias("_pmax"))
    # One row per partition: this window is bounded by the partition count.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.max("_pmax").over(earlier).alias("_offset"))
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out, F.greatest("_local", "_offset")).drop("_v", "_part", "_local", "_offset")
