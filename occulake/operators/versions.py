"""Tables whose versions are published one after another and stay readable.

Every version is a folder that never changes. A small file names it once it is
complete; the file with the highest number names the current version. Publishing
is one rename of that file, so readers see the old version or the new one, and a
stop at any point leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from occulake.operators.merge import clustered, table_exists


def versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the published versions, oldest first."""
    if not table_exists(spark, f"{table}/published"):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/published")
    names = [st.getPath().getName() for st in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    return sorted(int(name) for name in names if name.isdigit())


def publish(df: DataFrame, table: str, partition_by: str | None = None) -> int:
    """Write ``df`` as the table's next version and make it the current one.

    Fails, and leaves the table alone, if another writer has published that
    version meanwhile.
    """
    spark, path = df.sparkSession, df.sparkSession._jvm.org.apache.hadoop.fs.Path
    number, name = max(versions(spark, table), default=0) + 1, uuid.uuid4().hex
    writer = (clustered(df, partition_by) if partition_by else df).write
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{table}/data/{name}")
    fs = path(table).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path(f"{table}/published"))
    draft = path(f"{table}/data/{name}.draft")
    out = fs.create(draft)
    out.write(bytearray(name.encode()))
    out.close()
    target = path(f"{table}/published/{number:09}")
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"version {number} of {table} has been published by another writer")
    return number


def read_version(spark: SparkSession, table: str, number: int | None = None) -> DataFrame:
    """A published version, by default the current one."""
    known = versions(spark, table)
    if not known or (number is not None and number not in known):
        raise FileNotFoundError(f"{table} has no version {number or ''}".rstrip())
    name = spark.read.text(f"{table}/published/{number or known[-1]:09}").first()[0]
    return spark.read.parquet(f"{table}/data/{name}")
