"""What streams report about themselves: late rows, balance, throughput, silence."""

import datetime as dt
import random
import zlib

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from occulake.operators.merge import table_exists, write_table
from occulake.plans.bronze import bronze_table
from occulake.sources.tables import RAW_READING_FIELDS, read_raw_readings
from occulake.streaming import jobs as J
from occulake.streaming.silence import SilenceWatch, stream_silence_alerts


def land(folder, number, rows):
    """One made-up feed file of (location, reading time, landing time)."""
    columns = {c: [None] * len(rows) for c in RAW_READING_FIELDS}
    columns |= {"location": [r[0] for r in rows], "available_spaces": ["5"] * len(rows), "timestamp": [r[1].strftime("%Y-%m-%dT%H:%M:%S") for r in rows],
                "ingestion_timestamp": [r[2].strftime("%Y-%m-%dT%H:%M:%S.%f") for r in rows]}
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.table({k: pa.array(v, pa.string()) for k, v in columns.items()}), folder / f"raw_readings-{number}.parquet")


def run(job, spark, tmp_path):
    return job(spark, str(tmp_path / "feed"), out_dir=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), max_files_per_trigger=1)


START = dt.datetime(2025, 10, 1)


def test_the_engine_counts_late_rows_over_restarts(spark, tmp_path):
    day = lambda d, n: [(f"p{i}", START + dt.timedelta(days=d, minutes=i), START + dt.timedelta(days=d)) for i in range(n)]
    for number, rows in enumerate((day(0, 5), day(10, 5), day(10, 6) + day(9.5, 2))):
        land(tmp_path / "feed", number, rows)
        run(J.stream_late_data, spark, tmp_path)
    land(tmp_path / "feed", 3, day(11, 4) + day(1, 3))
    found = run(J.stream_late_data, spark, tmp_path).orderBy("batch_id").collect()
    assert [(r.rows, r.late_rows) for r in found] == [(5, 0), (5, 0), (8, 0), (7, 3)]
    assert spark.read.parquet(str(tmp_path / "out" / "kept")).count() == 5 + 5 + 3 + 4


def test_all_messages_count_in_whatever_order_they_arrive(spark, tmp_path):
    rng = random.Random(1)
    rows = [(rng.choice(["Torget", " torget ", "Kaien", "Jorenholmen", None]), START, START + dt.timedelta(minutes=rng.randrange(600))) for _ in range(900)]
    rows.sort(key=lambda r: r[2], reverse=True)
    for number in range(3):
        land(tmp_path / "feed", number, rows[300 * number:300 * number + 300])
        found = run(J.stream_topic_metrics, spark, tmp_path)
    assert found.agg({"messages": "sum"}).first()[0] == 900
    balance = J.stream_partition_balance(spark, str(tmp_path / "feed"), max_files_per_trigger=1).collect()
    expected = {}
    for place, _, at in rows:
        key = (place or "").strip().lower()
        counts = expected.setdefault((at.replace(minute=0), zlib.crc32(key.encode()) % 3), {})
        counts[key] = counts.get(key, 0) + 1
    assert {(r.hour_start, r.partition): (r.messages, r["keys"], r.top_key_messages) for r in balance} == {k: (sum(v.values()), len(v), max(v.values())) for k, v in expected.items()}
    assert all(sum(r.share for r in balance if r.hour_start == hour) == pytest.approx(1) for hour in {r.hour_start for r in balance})


def silences_by_hand(rows):
    newest, found = max(at for _, _, at in rows), set()
    for place in {p for p, _, _ in rows}:
        times = sorted({at for p, _, at in rows if p == place})
        for last, following in zip(times, [*times[1:], None]):
            gap = (following or newest) - last
            for name, hours in (("silent_warning", 1), ("silent_error", 2)):
                if gap > dt.timedelta(hours=hours):
                    found.add((place, last, name, last + dt.timedelta(hours=hours)))
            if following and gap > dt.timedelta(hours=1):
                found.add((place, last, "returned", following))
    return found


def test_each_silence_is_told_once(spark, tmp_path):
    rng = random.Random(3)
    rows = sorted(((p, START, START + dt.timedelta(minutes=15 * rng.randrange(60 if p < "d" else 30))) for p in "abcdef" for _ in range(14)), key=lambda r: r[2])
    for number in range(3):
        land(tmp_path / "feed", number, rows[28 * number:28 * number + 28])
        if number != 1:
            found = [tuple(r) for r in run(stream_silence_alerts, spark, tmp_path).collect()]
    assert len(found) == len(set(found)) and set(found) == silences_by_hand(rows)
    assert {tuple(r) for r in stream_silence_alerts(spark, str(tmp_path / "feed")).collect()} == set(found)


def test_a_replacement_that_stopped_is_completed(spark, tmp_path):
    path = tmp_path / "table"
    write_table(spark.range(3), str(path))
    write_table(spark.range(5), str(path))
    assert [p.name for p in tmp_path.iterdir()] == ["table"]
    path.rename(tmp_path / "table.replaced-1")
    spark.range(7).write.parquet(str(tmp_path / "table.new-1"))
    assert table_exists(spark, str(path)) and spark.read.parquet(str(path)).count() == 7
    assert not table_exists(spark, str(tmp_path / "other")) and not table_exists(spark, str(tmp_path / "no" / "folder"))


def test_silences_are_found_in_whole_batches_of_arrivals():
    hour = 3_600_000_000

    class Handle:
        """State and timers of one location."""
        last, timers = None, ()
        getValueState = lambda self, *_: self
        exists = lambda self: self.last is not None
        get = lambda self: self.last
        update = lambda self, value: setattr(self, "last", value)
        listTimers = lambda self: self.timers
        registerTimer = deleteTimer = lambda self, at: None

    watch = SilenceWatch()
    watch.init(Handle())
    batches = [pd.DataFrame({"arrival": [5 * hour, 0, 0]}), pd.DataFrame({"arrival": [hour, hour + 1]})]
    found = pd.concat(watch.handleInputRows(("a",), iter(batches), None))
    assert list(found.alert_type) == ["silent_warning", "silent_error", "returned"] and watch.state.last == (5 * hour, 0)
    assert list(found.alert_time.astype("int64")) == [2 * hour + 1, 3 * hour + 1, 5 * hour]


def test_the_merge_sink_holds_no_batch_in_memory(spark, made_up_readings, tmp_path, monkeypatch):
    batch = J.gated_stream(read_raw_readings(spark, made_up_readings))
    monkeypatch.setattr(type(batch), "persist", None)
    merge = J.merge_micro_batch(str(tmp_path / "bronze"))
    for number, part in enumerate([batch.where("available_spaces_int % 2 = 0"), batch, batch]):
        merge(part, number)
    rows = lambda frame: sorted(map(tuple, frame.select(*J.MERGE_COLUMNS).collect()))
    assert rows(spark.read.parquet(str(tmp_path / "bronze"))) == rows(bronze_table(read_raw_readings(spark, made_up_readings)))
