"""Streaming jobs: final tables equal the batch results, also across a restart.

The feed is the sf0.001 readings split into three files; the test first
streams two of them, then adds the third and resumes from the checkpoint.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from occulake.plans import bronze as B
from occulake.sources.tables import read_raw_readings
from occulake.streaming import jobs as J


@pytest.fixture(scope="module")
def feed(tiny):
    table = pq.read_table(os.path.join(tiny, "raw_readings.parquet"))
    folder = tempfile.mkdtemp(prefix="occulake-feed-")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    return folder, parts


def _stage(folder, parts, upto):
    for i, part in enumerate(parts[:upto]):
        path = os.path.join(folder, f"raw_readings_{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


def _run_twice(feed, tmp_path, job, **kw):
    folder, parts = feed
    src = tempfile.mkdtemp(prefix="occulake-src-")
    for name in os.listdir(folder):
        shutil.copy(os.path.join(folder, name), src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(src, parts, 2)
    job(out_dir=out, checkpoint=ckpt, data_dir=src, **kw)
    _stage(src, parts, 3)
    return job(out_dir=out, checkpoint=ckpt, data_dir=src, **kw)


@pytest.fixture(scope="module")
def gated(spark, tiny):
    return B.gate(B.typed_readings(read_raw_readings(spark, tiny))).withColumn(
        "loc", F.lower(F.trim("location")))


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_bronze_ingest_keeps_every_gated_row(spark, feed, tmp_path, gated):
    got = _run_twice(feed, tmp_path, lambda **k: J.stream_bronze_ingest(spark, **k))
    cols = ["merge_key", "available_spaces_int", "ingestion_timestamp"]
    assert _rows(got, cols) == _rows(gated, cols)


def test_dedup_lands_each_key_once(spark, feed, tmp_path, gated):
    got = _run_twice(feed, tmp_path, lambda **k: J.stream_dedup_ingest(spark, **k))
    keys = [r[0] for r in got.select("merge_key").collect()]
    assert len(keys) == len(set(keys)) == gated.select("merge_key").distinct().count()


def test_merge_sink_equals_batch_bronze(spark, feed, tmp_path, tiny):
    got = _run_twice(feed, tmp_path, lambda **k: J.stream_merge_sink(spark, max_files_per_trigger=1, **k))
    batch = B.bronze_table(read_raw_readings(spark, tiny))
    cols = ["merge_key", "available_spaces_int", "ingestion_timestamp", "pipeline_run_id"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_tumbling_windows_equal_batch(spark, feed, tmp_path, gated):
    got = _run_twice(feed, tmp_path, lambda **k: J.stream_tumbling_occupancy(spark, **k))
    batch = gated.where(F.col("loc") != "").groupBy(
        "loc", F.date_trunc("hour", "recorded_timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("available_spaces_int").alias("min_free"),
        F.max("available_spaces_int").alias("max_free"))
    cols = ["loc", "window_start", "readings", "min_free", "max_free"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_sessions_match_brute_force(spark, feed, tmp_path, gated):
    got = _run_twice(feed, tmp_path, lambda **k: J.stream_activity_sessions(spark, max_files_per_trigger=1, **k))
    events = {}
    for r in gated.where(F.col("loc") != "").select("loc", "recorded_timestamp").collect():
        events.setdefault(r[0], []).append(r[1])
    import datetime as dt
    gap = dt.timedelta(minutes=30)
    expected = []
    for loc, ts in events.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last > gap:
                expected.append((loc, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        expected.append((loc, start, last + gap, n))
    assert _rows(got, ["loc", "session_start", "session_end", "readings"]) == sorted(
        expected, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_latest_state_equals_batch(spark, feed, tmp_path, gated):
    got = _run_twice(feed, tmp_path, lambda **k: J.stream_latest_state(spark, max_files_per_trigger=1, **k))
    batch = gated.where(F.col("loc") != "").groupBy("loc").agg(
        F.max(F.struct("recorded_timestamp", "ingestion_timestamp", "available_spaces_int")).alias("s"))
    expected = sorted(((r["loc"], r["s"][0], r["s"][2], r["s"][1]) for r in batch.collect()),
                      key=lambda t: tuple((x is None, str(x)) for x in t))
    assert _rows(got, J.LATEST_COLUMNS) == expected


def test_alerts_and_retention(spark, feed, tmp_path, tiny):
    got = _run_twice(feed, tmp_path, lambda **k: J.stream_anomaly_alerts(spark, **k))
    raw = read_raw_readings(spark, tiny)
    assert _rows(got, J.ALERT_COLUMNS) == _rows(J.alerts_of(raw), J.ALERT_COLUMNS)
    kept = _run_twice(feed, tmp_path / "r", lambda **k: J.stream_retention(spark, **k))
    since = F.to_timestamp(F.lit("2025-11-24 00:00:00"))
    assert kept.count() == raw.where(B.P.reading_timestamp("timestamp") >= since).count()


def test_late_rows_are_counted_per_batch(spark, feed, tmp_path, gated):
    stats = _run_twice(feed, tmp_path, lambda **k: J.stream_late_data(
        spark, delay_hours=1, max_files_per_trigger=1, **k)).orderBy("batch_id").collect()
    assert len(stats) == 3 and sum(r["rows"] for r in stats) == gated.count()
    assert stats[0]["late_rows"] == 0 and stats[0]["watermark"] is None
    assert sum(r["late_rows"] for r in stats) > 0


def test_a_table_folder_streams_like_a_single_file(spark, feed, tiny, tmp_path):
    folder = tmp_path / "landing" / "raw_readings.parquet"
    folder.mkdir(parents=True)
    for i, part in enumerate(feed[1]):
        pq.write_table(part, folder / f"part-{i}.parquet")
    single = J.stream_latest_state(spark, tiny)
    split = J.stream_latest_state(spark, str(tmp_path / "landing"))
    assert single.count() > 0 and _rows(split, single.columns) == _rows(single, single.columns)


def test_a_session_across_midnight_is_kept_once(spark, tmp_path):
    write = J.session_micro_batch(str(tmp_path / "sessions"))
    for number, time in enumerate(("2025-10-01 23:20:00", "2025-10-01 23:45:00")):
        write(spark.createDataFrame([("a", time)], "loc string, at string").select("loc", F.to_timestamp("at").alias("recorded_timestamp")), number)
    rows = spark.read.parquet(str(tmp_path / "sessions")).collect()
    assert [(r["readings"], str(r["end_date"])) for r in rows] == [(2, "2025-10-02")]
