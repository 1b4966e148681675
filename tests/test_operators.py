"""Reusable operators against brute-force Python versions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from occulake.operators.latest import latest_per_key
from occulake.operators.merge import upsert, write_table
from occulake.operators.numbering import dense_ids
from occulake.operators.prefix import running_totals


def test_latest_per_key_nulls_lowest_and_ties(spark):
    rows = [("a", 1, None, "x"), ("a", 1, 5, "y"), ("a", None, 9, "z"), ("b", 2, 1, "p"), ("b", 2, 1, "q"),
            (None, 3, 3, "n")]
    df = spark.createDataFrame(rows, "k string, o1 int, o2 int, v string")
    got = {r["k"]: (r["o1"], r["o2"], r["v"]) for r in latest_per_key(df, ["k"], ["o1", "o2"]).collect()}

    def key(t):
        return tuple((x is not None, x) for x in t)

    expected = {}
    for k, o1, o2, v in rows:
        cur = expected.get(k)
        if cur is None or key((o1, o2, v)) > key(cur):
            expected[k] = (o1, o2, v)
    assert got == expected


def test_dense_ids_are_one_to_n_in_order(spark):
    vals = [("b",), (None,), ("a",), ("a",), ("c",), (None,), ("b",)] * 30
    df = spark.createDataFrame(vals, "s string").repartition(5)
    out = dense_ids(df, [F.col("s").asc_nulls_last()], "id", num_partitions=4).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(vals) + 1))
    ordered = [r["s"] for r in sorted(out, key=lambda r: r["id"])]
    assert ordered == sorted([v[0] for v in vals], key=lambda s: (s is None, s or ""))


def test_running_totals_match_cumsum(spark):
    rows = [(i, (i * 7) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "t int, v int").repartition(3)
    out = running_totals(df, [F.col("t").asc()], {"cum": F.col("v")}, position="pos", num_partitions=4)
    got = {r["t"]: (r["cum"], r["pos"]) for r in out.collect()}
    acc = 0
    for i, (t, v) in enumerate(rows):
        acc += v
        assert got[t] == (acc, i + 1)


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="occulake-test-"), "t")
    first = spark.createDataFrame([("k1", "2025-01-01", 1), ("k2", "2025-01-02", 2)], "k string, d string, v int")
    upsert(spark, target, first, ["k"], partition_by="d")
    batch = spark.createDataFrame([("k2", "2025-01-02", 20), ("k3", "2025-01-03", 3)], "k string, d string, v int")
    upsert(spark, target, batch, ["k"], partition_by="d")
    upsert(spark, target, batch, ["k"], partition_by="d")
    got = sorted((r["k"], r["v"]) for r in spark.read.parquet(target).collect())
    assert got == [("k1", 1), ("k2", 20), ("k3", 3)]


def test_upsert_moves_key_out_of_old_partition(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="occulake-test-"), "t")
    upsert(spark, target, spark.createDataFrame([("k1", "d1", 1), ("k2", "d1", 2)], "k string, d string, v int"),
           ["k"], partition_by="d", keys_can_move=True)
    upsert(spark, target, spark.createDataFrame([("k1", "d2", 9)], "k string, d string, v int"), ["k"],
           partition_by="d", keys_can_move=True)
    got = sorted((r["k"], r["d"], r["v"]) for r in spark.read.parquet(target).collect())
    assert got == [("k1", "d2", 9), ("k2", "d1", 2)]


def test_prefix_max_is_exclusive(spark):
    from occulake.operators.prefix import prefix_max
    rows = [(i, (i * 37) % 11 if i % 5 else None) for i in range(120)]
    df = spark.createDataFrame(rows, "t int, v int").repartition(3)
    got = {r["t"]: r["m"] for r in prefix_max(df, [F.col("t").asc()], F.col("v"), "m", num_partitions=4).collect()}
    best = None
    for t, v in rows:
        assert got[t] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_upsert_empties_the_partition_of_a_moved_last_row(spark, tmp_path):
    target = str(tmp_path / "t")
    for day in ("d1", "d2"):
        upsert(spark, target, spark.createDataFrame([("k1", day, 1)], "k string, d string, v int"), ["k"],
               partition_by="d", keys_can_move=True)
    assert [tuple(r) for r in spark.read.parquet(target).select("k", "d").collect()] == [("k1", "d2")]


def test_failed_replace_leaves_the_table(spark, tmp_path):
    target = str(tmp_path / "t")
    write_table(spark.range(5), target)
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_table(broken, target)
    assert spark.read.parquet(target).count() == 5
    write_table(spark.read.parquet(target).where("id < 2"), target)
    assert spark.read.parquet(target).count() == 2


def test_rows_compete_by_order_whichever_batch_comes_first(spark, tmp_path):
    batches = [spark.createDataFrame([("k", "d", t, v)], "k string, d string, t int, v int") for t, v in ((1, 100), (2, 90))]
    for name, order in (("a", batches), ("b", batches[::-1])):
        for batch in order:
            upsert(spark, str(tmp_path / name), batch, ["k"], partition_by="d", order=["t"])
        assert [r["v"] for r in spark.read.parquet(str(tmp_path / name)).collect()] == [90]
