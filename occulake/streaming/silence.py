"""Alerts when a location stops delivering readings, and when it returns.

Spark keeps the last arrival of every location as state, with a timer for each
alert. A timer that the watermark passes tells of a silence while it lasts; a
reading that comes after a silence which no timer has told yet tells it late, so
each alert is given once however the feed is split.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from occulake.functions import parsing as P
from occulake.streaming.jobs import _append_parquet, _paths, reading_stream

LEVELS = (("silent_warning", timedelta(hours=1)), ("silent_error", timedelta(hours=2)))
RETURNED = "returned"

ALERT_SCHEMA = "loc string, last_arrival timestamp, alert_type string, alert_time timestamp"

#: How far the watermark trails the newest arrival, so that rows landed at the same
#: moment in the next file still count. Timers run ahead by as much.
DELAY = timedelta(seconds=1)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


MICROSECOND = timedelta(microseconds=1)


def _alert_rows(loc: str, alerts: list[tuple[int, str, int]]) -> pd.DataFrame:
    start, kind, at = zip(*alerts) if alerts else ((), (), ())
    time = lambda micros: pd.Series(np.array(micros, "datetime64[us]"))
    return pd.DataFrame({"loc": pd.Series([loc] * len(alerts), dtype=object), "last_arrival": time(start), "alert_type": pd.Series(kind, dtype=object), "alert_time": time(at)})


class SilenceWatch(StatefulProcessor):
    """State per location: last arrival in microseconds, and alerts given since."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("last", "arrival long, given int")

    def _alerts(self, last: int, given: int, until: int) -> list[tuple[int, str, int]]:
        """Alerts (last arrival, type, time) due before ``until`` and not yet given."""
        due = [(last, name, last + wait // MICROSECOND) for name, wait in LEVELS[given:]]
        return [alert for alert in due if until > alert[2]]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrivals = np.unique(np.concatenate([batch["arrival"].unique() for batch in rows]))
        last, given = self.state.get() if self.state.exists() else (None, 0)
        if last is not None:
            arrivals = np.append(last, arrivals[arrivals > last])
        # Only gaps that may give an alert are looked at one by one.
        long_gap = np.diff(arrivals) > LEVELS[0][1] // MICROSECOND
        long_gap[:1] |= given > 0
        found = []
        for i in np.flatnonzero(long_gap):
            start, back = int(arrivals[i]), int(arrivals[i + 1])
            found += self._alerts(start, given if i == 0 else 0, back) + [(start, RETURNED, back)]
        if len(arrivals) > 1:
            given = 0
        last = int(arrivals[-1])
        self.state.update((last, given))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        for _, wait in LEVELS:
            self.handle.registerTimer((last + (wait - DELAY) // MICROSECOND) // 1000 + 1)
        yield _alert_rows(key[0], found)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, given = self.state.get()
        passed = expiredTimerInfo.getExpiryTimeInMs() * 1000 + DELAY // MICROSECOND
        found = self._alerts(last, given, passed)
        self.state.update((last, given + len(found)))
        yield _alert_rows(key[0], found)

    def close(self) -> None:
        pass


def stream_silence_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Silence alerts per location in their own sink.

    Arrivals are landing times; files must come in the order of landing. Rows
    without a location or landing time are ignored. The newest arrival of the
    whole feed decides whether a location is silent now.
    """
    out, ckpt = _paths(spark, "stream_silence", out_dir, checkpoint)
    at = P.ingest_timestamp("ingestion_timestamp")
    arrivals = (reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
                .select(P.clean_name("location").alias("loc"), at.alias("landed"), F.unix_micros(at).alias("arrival"))
                .where("loc <> '' and landed is not null").withWatermark("landed", f"{DELAY.seconds} seconds"))
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB)  # the only store with timers
    try:
        _append_parquet(arrivals.groupBy("loc").transformWithStateInPandas(SilenceWatch(), ALERT_SCHEMA, "Append", "EventTime"), out, ckpt)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(ALERT_SCHEMA).parquet(out)
