"""Compaction merges files and leaves every row as it is."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from occulake.operators import compaction as C

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("text", T.StringType()), T.StructField("day", T.DateType())])


def files(path):
    return {p.relative_to(path): p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


@pytest.mark.parametrize("target_mb", [128, 0.02])
def test_compaction_keeps_rows(spark, tmp_path, target_mb):
    path = tmp_path / "table"
    day = lambda n: dt.date(2025, 11, 1 + n)
    for load in range(4):
        rows = [(k, None if k % 7 == 0 else f"{(k + 1500 * load) * 2654435761 % 2**32:x}" * 4, day(k % 2)) for k in range(1500)] + [(1, "again", day(0))] * 3
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("append").partitionBy("day").parquet(str(path))
    spark.createDataFrame([(5, "alone", day(9))], SCHEMA).coalesce(1).write.mode("append").partitionBy("day").parquet(str(path))
    read = lambda: sorted(map(repr, spark.read.schema(SCHEMA).parquet(str(path)).collect()))
    count = lambda: {r["day"]: (r["rows"], r["files"]) for r in C.partition_files(spark, str(path), SCHEMA, "day").collect()}
    rows, before, untouched = read(), count(), set((path / "day=2025-11-10").iterdir())
    C.compact(spark, str(path), SCHEMA, "day", target_mb)
    after, stored = count(), files(path)
    assert read() == rows and {k: n for k, (n, _) in after.items()} == {k: n for k, (n, _) in before.items()}
    assert before[day(0)][1] >= 12 and set((path / "day=2025-11-10").iterdir()) == untouched
    assert (after[day(0)][1] == 1) if target_mb == 128 else (1 < after[day(0)][1] < before[day(0)][1])
    C.compact(spark, str(path), SCHEMA, "day", target_mb)
    assert files(path) == stored
