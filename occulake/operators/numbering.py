"""Dense surrogate ids 1..n in a global order, without a single-partition sort.

A window ``row_number()`` with no partition moves every row into one task.
Here the rows are range-partitioned and sorted by the order columns, each
partition numbers its own rows, and a prefix sum over the per-partition
counts (one small row per partition) shifts them into one global sequence.
The ranged frame is checkpointed to the shared checkpoint folder first, so
the counts and the numbering see the same partitioning even if range sampling
or a lost executor would recompute it differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occulake.session import checkpoint_root


def dense_ids(df: DataFrame, order: Sequence[Column], id_col: str,
              num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order`` (sort expressions)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the prefix sum is over a bounded, tiny frame.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part")
    local_index = F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.withColumn(id_col, F.col("_offset") + local_index + 1).drop(
        "_part", "_local", "_offset"
    )
