"""Published versions, and the bronze table without one of its sources."""

import pytest
from pyspark.sql import functions as F

from occulake.operators import versions as V
from occulake.plans import bronze as B
from occulake.plans import rollback
from occulake.plans.rollback import bronze_source_rollback
from occulake.sources.tables import read_raw_readings


def test_a_stop_at_any_step_leaves_the_current_version(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        V.read_version(spark, table)
    assert V.publish(spark.range(3), table) == 1
    broken = spark.range(9).select(F.raise_error(F.lit("stop")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        V.publish(broken, table)
    assert V.read_version(spark, table).count() == 3
    monkeypatch.setattr(V, "versions", lambda *_: [])  # as a second writer would see it that started earlier
    with pytest.raises(FileExistsError):
        V.publish(spark.range(4), table)
    monkeypatch.undo()
    assert V.publish(spark.range(5), table) == 2 and V.versions(spark, table) == [1, 2]
    assert [V.read_version(spark, table, n).count() for n in (1, 2, None)] == [3, 5, 5]


def test_rollback_equals_a_load_without_the_source(spark, tiny, tmp_path):
    table, raw = str(tmp_path / "bronze"), read_raw_readings(spark, tiny)
    source = raw.where("data_source is not null").groupBy("data_source").count().orderBy("count").first()[0]
    changes = {r.merge_key: r for r in bronze_source_rollback(spark, tiny, source, table).collect()}
    rows = lambda frame: {r.merge_key: r for r in frame.select(*B.BRONZE_COLUMNS).collect()}
    before, after = rows(V.read_version(spark, table, 1)), rows(V.read_version(spark, table, 2))
    assert before == rows(B.bronze_table(raw)) and after == rows(B.bronze_table(raw.where(~F.col("data_source").eqNullSafe(source))))
    assert changes.keys() == {k for k, r in before.items() if after.get(k) != r} and changes and not after.keys() - before.keys()
    assert all((r.action == "removed") == (k not in after) for k, r in changes.items())
    assert bronze_source_rollback(spark, tiny, "never delivered", str(tmp_path / "other")).count() == 0


def test_rollback_publishes_without_joins_and_mends_a_stored_table(spark, made_up_readings, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(rollback, "publish", lambda df, *args: plans.append(df._jdf.queryExecution().executedPlan().toString()) or V.publish(df, *args))
    first, second = str(tmp_path / "loaded"), str(tmp_path / "stored")
    expected = {tuple(r) for r in bronze_source_rollback(spark, made_up_readings, "csv_import", first).collect()}
    assert expected and len(plans) == 2 and not any("Join" in plan for plan in plans)
    V.publish(B.bronze_table(read_raw_readings(spark, made_up_readings)), second, "recorded_date")
    assert {tuple(r) for r in bronze_source_rollback(spark, made_up_readings, "csv_import", second).collect()} == expected
    rows = lambda table: {tuple(r) for r in V.read_version(spark, table).select(*B.BRONZE_COLUMNS).collect()}
    assert rows(first) == rows(second)
