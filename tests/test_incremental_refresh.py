"""Refreshed tables equal a full load, whatever the new landings change."""

from pyspark.sql import functions as F

from occulake.plans import incremental as I
from occulake.sources.tables import read_raw_readings


def tables(spark, root):
    found = {}
    for name in ("bronze", "facts", "report", "locations"):
        frame = spark.read.parquet(f"{root}/{name}")
        if name == "locations":
            frame = frame.drop("latitude", "longitude")  # means, whose last digit follows the order of rows
        found[name] = sorted(map(str, frame.select(*sorted(frame.columns)).collect()))
    return found


def landing(spark, rows):
    """Made-up readings: (location, day, hour, free spaces, latitude, landing day)."""
    columns = "date string, time string, location string, latitude string, longitude string, available_spaces string, timestamp string, data_source string, ingestion_timestamp string, pipeline_run_id string"
    return spark.createDataFrame([
        (None, None, place, latitude, "5.73", free, f"2025-11-{day:02}T{hour:02}:00:00", "sensor", f"2025-11-{landed:02}T00:00:00.000000", "run")
        for place, day, hour, free, latitude, landed in rows], columns)


def test_refresh_equals_full_load(spark, tiny, tmp_path):
    raw = read_raw_readings(spark, tiny)
    changes = I.medallion_incremental_refresh(spark, tiny, root=str(tmp_path / "step")).toPandas()
    I.first_load(spark, raw, str(tmp_path / "full"))
    assert tables(spark, tmp_path / "step") == tables(spark, tmp_path / "full")
    assert len(changes) and (changes[I.CHANGES].sum(axis=1) > 0).all() and changes.recorded_date.is_unique
    again = I.load_new(spark, raw.where(F.col("ingestion_timestamp") >= I.SINCE), str(tmp_path / "step"))
    assert again.count() == 0 and tables(spark, tmp_path / "step") == tables(spark, tmp_path / "full")


def test_a_place_that_fails_the_gate_loses_its_facts(spark, tmp_path):
    first = [("Torget", 3, h, "20", "58.97", 4) for h in range(4)] + [("Kaien", 3, 8, "10", "58.97", 4), ("Kaien", 5, 8, "11", "58.97", 6)]
    later = [("Torget", 9, h, "20", None, 10) for h in range(9)] + [("Kaien", 5, 8, "12", "58.97", 10)]
    I.first_load(spark, landing(spark, first), str(tmp_path / "step"))
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "step" / "bronze" / "recorded_date=2025-11-03").iterdir()}
    changes = {r.recorded_date.day: r for r in I.load_new(spark, landing(spark, later), str(tmp_path / "step")).collect()}
    I.first_load(spark, landing(spark, first + later), str(tmp_path / "full"))
    assert tables(spark, tmp_path / "step") == tables(spark, tmp_path / "full")
    assert {d: tuple(r)[1:] for d, r in changes.items()} == {3: (0, 0, 0, 4, 1, 5, 1), 5: (0, 1, 1, 1, 1, 1, 1), 9: (9, 0, 0, 0, 0, 9, 0)}
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "step" / "bronze" / "recorded_date=2025-11-03").iterdir()} == written


def test_tables_are_shuffled_once_before_they_are_written(spark, tiny, tmp_path):
    I.first_load(spark, read_raw_readings(spark, tiny), str(tmp_path))
    bronze, locations = I.B.read_bronze(spark, f"{tmp_path}/bronze"), I.S.read_locations(spark, f"{tmp_path}/locations")
    plans = [I.B.bronze_table(read_raw_readings(spark, tiny), placed=True), I.S.occupancy_facts(bronze, locations, placed=True), I.merged_readings(bronze, bronze)]
    for plan in plans:
        assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(recorded_date") == 1
        assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    for table in ("bronze", "facts"):
        assert max(len(list(day.glob("*.parquet"))) for day in (tmp_path / table).glob("recorded_date=*")) <= I.B.PARTS
    assert I.merged_readings(bronze, bronze).where("_change is not null").count() == 0
