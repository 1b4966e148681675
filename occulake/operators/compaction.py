"""Merge the small files of a partitioned Parquet table.

Frequent appends leave many small files in each partition. Compaction rewrites
only partitions that have more files than their size calls for. The new files
are complete before they replace the old ones, and rows are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_MB = 128


def partition_files(spark: SparkSession, path: str, schema: T.StructType, partition_by: str) -> DataFrame:
    """Rows, data files and bytes of every partition that holds rows."""
    files = spark.read.schema(schema).parquet(path).groupBy(partition_by, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(partition_by).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def compact(spark: SparkSession, path: str, schema: T.StructType, partition_by: str, target_mb: float = TARGET_MB) -> None:
    """Rewrite each partition into one file, or into several where one would exceed ``target_mb``.

    Merged files are often smaller than their parts together, so sizes are looked
    at again until no partition has files to spare. A compacted table is left as
    it is. Only the list of partitions comes to the driver.
    """
    needed = F.greatest(F.ceil(F.col("bytes") / (target_mb * (1 << 20))), F.lit(1)).cast("int")
    while True:
        scattered = partition_files(spark, path, schema, partition_by).withColumn("needed", needed).where("files > needed").select(partition_by, "needed").collect()
        if not scattered:
            return
        plan, first = [], 0
        for value, count in scattered:
            plan.append((value, first, count))
            first += count
        plan = spark.createDataFrame(plan, T.StructType([schema[partition_by], T.StructField("_first", T.IntegerType()), T.StructField("_count", T.IntegerType())]))
        rows = spark.read.schema(schema).parquet(path).where(F.col(partition_by).isin([value for value, _ in scattered]))
        # Each new file has a task of its own.
        file = F.col("_first") + F.pmod(F.xxhash64(*[c for c in schema.names if c != partition_by]), F.col("_count")).cast("int")
        (rows.join(F.broadcast(plan), partition_by).withColumn("_file", file).repartitionById(first, "_file").select(*schema.names)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path))
