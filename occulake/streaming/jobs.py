"""Structured Streaming jobs over the landed readings feed.

Every job reads the feed folder as a file stream with the explicit raw
schema, applies the same typed/gated transforms as the batch bronze layer,
and writes to a sink that survives a restart from its checkpoint without
losing or repeating output:

* plain appends use the Parquet file sink (exactly-once via its commit log);
* running aggregates use update mode and ``foreachBatch`` with a keyed
  upsert, so replaying a micro-batch rewrites the same rows;
* sessions are folded into the session table per micro-batch (interval
  merge of new events with the sessions they touch), since Spark's session
  windows only emit in complete or append mode.

Each ``stream_*`` function runs the query with ``availableNow`` (consume what
is there, then stop) and returns the sink as a batch DataFrame. Calling it
again with the same ``out_dir`` and ``checkpoint`` resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from occulake.functions import parsing as P
from occulake.operators.latest import latest_per_key
from occulake.operators.merge import is_folder, overwrite_partitions, table_exists, upsert
from occulake.plans import bronze as B
from occulake.session import AS_OF_DEFAULT, prepare, work_dir
from occulake.sources.tables import RAW_READING_FIELDS, RAW_READINGS, table_path

# Event-time watermark of the stream jobs: no reading trails it in the feed.
WATERMARK = "30 days"


def reading_stream(spark: SparkSession, source_dir: str, file_glob: str = "raw_readings*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw readings as a stream, files in arrival order.

    A table that is a folder is streamed itself, with all its part files. Where
    readings are single files, the landing folder is streamed and the files are
    picked by name, since a file cannot be a stream's path.
    """
    prepare(spark)
    r = spark.readStream.schema(RAW_READINGS).option("latestFirst", "false")
    if is_folder(spark, table_path(source_dir, "raw_readings")):
        source_dir = table_path(source_dir, "raw_readings")
    else:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source_dir)


def gated_stream(stream: DataFrame) -> DataFrame:
    """Typed, gated readings with the cleaned location ``loc``."""
    return B.gate(B.typed_readings(stream)).withColumn("loc", P.clean_name("location"))


def _paths(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None):
    base = None if (out_dir and checkpoint) else work_dir(spark, name)
    return out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def _append_parquet(df: DataFrame, out: str, checkpoint: str, partition_by: str | None = None) -> None:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(partition_by)
    _run(w.option("path", out))


def _upsert_sink(out: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read several times by the merge: keep it once.
        kept = batch.persist()
        upsert(batch.sparkSession, out, kept, keys)
        kept.unpersist()
    return write


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# --- append jobs -------------------------------------------------------------------

INGEST_COLUMNS = ["merge_key", "location", "recorded_timestamp", "available_spaces_int",
                  "latitude_double", "longitude_double", "has_valid_coordinates",
                  "ingestion_timestamp", "pipeline_run_id"]


def stream_bronze_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every gated reading (repeats kept) to the bronze stream table."""
    out, ckpt = _paths(spark, "stream_bronze", out_dir, checkpoint)
    rows = gated_stream(reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    _append_parquet(rows.select(*INGEST_COLUMNS), out, ckpt)
    return spark.read.parquet(out).select(*INGEST_COLUMNS)


DEDUP_COLUMNS = ["merge_key", "location", "recorded_timestamp", "available_spaces_int",
                 "ingestion_timestamp"]


def stream_dedup_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land each merge key once; dedup state is bounded by the watermark."""
    out, ckpt = _paths(spark, "stream_dedup", out_dir, checkpoint)
    rows = gated_stream(reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    once = rows.withWatermark("recorded_timestamp", WATERMARK).dropDuplicatesWithinWatermark(["merge_key"])
    _append_parquet(once.select(*DEDUP_COLUMNS), out, ckpt)
    return spark.read.parquet(out).select(*DEDUP_COLUMNS)


def stream_retention(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                     retention_hours: int = 168, out_dir: str | None = None,
                     checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep raw readings whose event time lies within the retention window."""
    out, ckpt = _paths(spark, "stream_retention", out_dir, checkpoint)
    raw = reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    since = F.to_timestamp(F.lit(as_of)) - F.make_interval(hours=F.lit(retention_hours))
    kept = raw.where(P.reading_timestamp("timestamp") >= since).select(*RAW_READING_FIELDS)
    _append_parquet(kept, out, ckpt)
    return spark.read.parquet(out).select(*RAW_READING_FIELDS)


# Alert rules in report order: (alert type, condition on the raw text).
def alert_rules() -> list[tuple[str, object]]:
    lat, lon = P.decimal_text("latitude"), P.decimal_text("longitude")
    spaces = P.int_text("available_spaces")
    return [
        ("missing_location", F.col("location").isNull()),
        ("bad_timestamp", P.reading_timestamp("timestamp").isNull()),
        ("bad_spaces", spaces.isNull()),
        ("negative_spaces", spaces < 0),
        ("bad_coordinates", lat.isNull() | lon.isNull()),
        ("out_of_range", (lat.isNotNull() & ~lat.between(50, 75)) | (lon.isNotNull() & ~lon.between(0, 30))),
    ]


ALERT_COLUMNS = ["alert_type", "location", "timestamp", "available_spaces", "latitude", "longitude",
                 "ingestion_timestamp"]


def alerts_of(raw: DataFrame) -> DataFrame:
    """One alert row per raw row and failed rule."""
    hits = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                              for name, cond in alert_rules()]), lambda x: x.isNotNull())
    return raw.select("*", F.explode(hits).alias("alert_type")).select(*ALERT_COLUMNS)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts to their own sink; the main query lands the gated rows.

    Two queries share the source, each with its own checkpoint, so each sink
    is exactly-once on its own. Alerts carry the location as compaction key.
    """
    out, ckpt = _paths(spark, "stream_alerts", out_dir, checkpoint)
    raw = reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    _append_parquet(gated_stream(raw).select(*INGEST_COLUMNS), f"{out}/bronze", f"{ckpt}/bronze")
    _append_parquet(alerts_of(raw), f"{out}/alerts", f"{ckpt}/alerts")
    return spark.read.parquet(f"{out}/alerts").select(*ALERT_COLUMNS)


# --- windowed aggregates --------------------------------------------------------------

def stream_tumbling_occupancy(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly window statistics of free spaces per location."""
    out, ckpt = _paths(spark, "stream_tumbling", out_dir, checkpoint)
    rows = gated_stream(reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    agg = rows.where(F.col("loc") != "").withWatermark("recorded_timestamp", WATERMARK).groupBy(
        "loc", F.window("recorded_timestamp", "1 hour")
    ).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("available_spaces_int").alias("avg_free"),
        F.min("available_spaces_int").alias("min_free"), F.max("available_spaces_int").alias("max_free"),
    ).select("loc", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "readings", "avg_free", "min_free", "max_free")
    _run(agg.writeStream.outputMode("update").option("checkpointLocation", ckpt)
         .foreachBatch(_upsert_sink(out, ["loc", "window_start"])))
    return _read_or_empty(spark, out, "loc string, window_start timestamp, window_end timestamp, "
                          "readings long, avg_free double, min_free int, max_free int")


def stream_sliding_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One-hour average of free spaces per location, sliding every 15 minutes."""
    out, ckpt = _paths(spark, "stream_sliding", out_dir, checkpoint)
    rows = gated_stream(reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    agg = rows.where(F.col("loc") != "").withWatermark("recorded_timestamp", WATERMARK).groupBy(
        "loc", F.window("recorded_timestamp", "1 hour", "15 minutes")
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("available_spaces_int").alias("avg_free")).select(
        "loc", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "readings", "avg_free")
    _run(agg.writeStream.outputMode("update").option("checkpointLocation", ckpt)
         .foreachBatch(_upsert_sink(out, ["loc", "window_start"])))
    return _read_or_empty(spark, out, "loc string, window_start timestamp, window_end timestamp, "
                          "readings long, avg_free double")


SESSION_GAP_MINUTES = 30
SESSION_SCHEMA = T.StructType([
    T.StructField("loc", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("readings", T.LongType()),
    T.StructField("batch_id", T.LongType()), T.StructField("end_date", T.DateType()),
])


def merge_intervals(pieces: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge (loc, start, last, readings) intervals whose gap is at most ``gap``.

    Sorted per location by start, a piece opens a new session when it starts
    more than the gap after the latest end seen before it; sessions are the
    runs between openings.
    """
    gap = F.make_interval(mins=F.lit(gap_minutes))
    order = Window.partitionBy("loc").orderBy("start", "last")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    flagged = pieces.withColumn("_prev_last", F.max("last").over(before)).withColumn(
        "_open", F.when(F.col("_prev_last").isNull() | (F.col("start") > F.col("_prev_last") + gap), 1)
        .otherwise(0))
    grouped = flagged.withColumn("_sid", F.sum("_open").over(upto))
    return grouped.groupBy("loc", "_sid").agg(
        F.min("start").alias("start"), F.max("last").alias("last"),
        F.sum("readings").cast("long").alias("readings"),
    ).drop("_sid")


def session_micro_batch(out: str, gap_minutes: int = SESSION_GAP_MINUTES) -> Callable[[DataFrame, int], None]:
    """Fold one micro-batch of events into the session table.

    Only sessions of the batch's locations that end after the batch's first
    event minus the gap (and start before its last event plus the gap) can
    change; they are read from the partitions of their end date, merged with
    the new events and written back to the touched end-date partitions. Rows
    carry the id of the batch that wrote them, so a replayed batch is
    recognised and skipped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        exists = table_exists(spark, out)
        current = spark.read.schema(SESSION_SCHEMA).parquet(out) if exists else None
        if current is not None and current.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        gap = F.make_interval(mins=F.lit(gap_minutes))
        events = batch.groupBy("loc", F.col("recorded_timestamp").alias("start")).agg(
            F.count(F.lit(1)).alias("readings")).withColumn("last", F.col("start"))
        pieces = events.select("loc", "start", "last", "readings")
        touched = None
        if current is not None:
            span = events.groupBy("loc").agg(F.min("start").alias("_lo"), F.max("last").alias("_hi"))
            low_date = events.agg(F.min("start")).first()[0]
            cur = current.where(F.col("end_date") >= F.to_date(F.lit(low_date) - gap))
            cand = cur.join(span, "loc").where(
                (F.col("session_end") >= F.col("_lo")) & (F.col("session_start") <= F.col("_hi") + gap))
            cand_pieces = cand.select("loc", F.col("session_start").alias("start"),
                                      (F.col("session_end") - gap).alias("last"), "readings")
            pieces = pieces.unionByName(cand_pieces)
            touched = cand.select("end_date")
            keep = cur.join(cand.select("loc", "session_start"), ["loc", "session_start"], "left_anti")
        merged = merge_intervals(pieces, gap_minutes).select(
            "loc", F.col("start").alias("session_start"), (F.col("last") + gap).alias("session_end"),
            "readings", F.lit(batch_id).cast("long").alias("batch_id"),
            F.to_date(F.col("last") + gap).alias("end_date"))
        if touched is None:
            rows = merged
        else:
            dates = touched.unionByName(merged.select("end_date")).distinct()
            rows = keep.join(dates, "end_date", "left_semi").unionByName(merged.select(*keep.columns))
        staging = work_dir(spark, "session-staging")
        rows.write.partitionBy("end_date").parquet(staging)
        # A session that now ends on a later day leaves its old day behind.
        left = [r[0] for r in touched.distinct().collect()] if touched is not None else []
        overwrite_partitions(spark, staging, rows.schema, out, "end_date", left)
    return write


def stream_activity_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Reporting sessions per location: gaps over 30 minutes split sessions.

    The session table is the state: each micro-batch folds its events into
    the sessions they touch (see ``session_micro_batch``), so state does not
    grow with closed sessions held in memory and replays are idempotent.
    """
    out, ckpt = _paths(spark, "stream_sessions", out_dir, checkpoint)
    rows = gated_stream(reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    events = rows.where(F.col("loc") != "").select("loc", "recorded_timestamp")
    _run(events.writeStream.option("checkpointLocation", ckpt).foreachBatch(session_micro_batch(out)))
    return _read_or_empty(spark, out, SESSION_SCHEMA.simpleString()).select(
        "loc", "session_start", "session_end", "readings")


LATEST_COLUMNS = ["loc", "recorded_timestamp", "available_spaces_int", "ingestion_timestamp"]


def stream_latest_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest reading per location kept as streaming state (compacted view)."""
    out, ckpt = _paths(spark, "stream_latest", out_dir, checkpoint)
    rows = gated_stream(reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    latest = rows.where(F.col("loc") != "").groupBy("loc").agg(
        F.max(F.struct("recorded_timestamp", "ingestion_timestamp", "available_spaces_int")).alias("s")
    ).select("loc", "s.recorded_timestamp", "s.available_spaces_int", "s.ingestion_timestamp")
    _run(latest.writeStream.outputMode("update").option("checkpointLocation", ckpt)
         .foreachBatch(_upsert_sink(out, ["loc"])))
    return _read_or_empty(spark, out, "loc string, recorded_timestamp timestamp, "
                          "available_spaces_int int, ingestion_timestamp string").select(*LATEST_COLUMNS)


def _add_up(rows: DataFrame, summary: Callable[[DataFrame], DataFrame], out: str, checkpoint: str) -> None:
    """Summarise each micro-batch into a folder of its own. The summaries of all
    batches add up, so rows count however late they arrive, and a batch that is
    replayed after a restart replaces its own summary."""
    def write(batch: DataFrame, batch_id: int) -> None:
        summary(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def stream_topic_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages, errors and bytes per minute of arrival, computed from the stream."""
    out, ckpt = _paths(spark, "stream_metrics", out_dir, checkpoint)
    raw = reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    ok = (F.col("has_valid_timestamp") == 1) & (F.col("has_valid_spaces") == 1) & F.col("location").isNotNull()
    size = sum((F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in RAW_READING_FIELDS), F.lit(0))

    def per_minute(batch: DataFrame) -> DataFrame:
        return B.typed_readings(batch).groupBy(F.date_trunc("minute", P.ingest_timestamp("ingestion_timestamp")).alias("minute_start")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(~ok).alias("error_messages"), F.sum(size.cast("long")).alias("bytes"))

    _add_up(raw, per_minute, out, ckpt)
    found = _read_or_empty(spark, out, "minute_start timestamp, messages long, error_messages long, bytes long")
    return found.where(F.col("minute_start").isNotNull()).groupBy("minute_start").agg(
        *[F.sum(c).alias(c) for c in ("messages", "error_messages", "bytes")],
    ).select("minute_start", "messages", "error_messages", (F.col("error_messages") / F.col("messages")).alias("error_rate"),
             (F.col("messages") / 60.0).alias("messages_per_second"), "bytes")


def stream_partition_balance(spark: SparkSession, data_dir: str, partitions: int = 3, out_dir: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """How evenly the messages of each hour of arrival fall on a topic's partitions.

    A message's key is its cleaned location; the key's checksum picks the
    partition, so a busy location shows as a partition's top key.
    """
    out, ckpt = _paths(spark, "stream_balance", out_dir, checkpoint)
    raw = reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)

    def per_key(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.date_trunc("hour", P.ingest_timestamp("ingestion_timestamp")).alias("hour_start"),
                             F.coalesce(P.clean_name("location"), F.lit("")).alias("key")).agg(F.count(F.lit(1)).alias("messages"))

    _add_up(raw, per_key, out, ckpt)
    keys = _read_or_empty(spark, out, "hour_start timestamp, key string, messages long").groupBy("hour_start", "key").agg(F.sum("messages").alias("messages"))
    found = keys.groupBy("hour_start", (F.crc32(F.encode("key", "UTF-8")) % partitions).cast("int").alias("partition")).agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("keys"), F.max("messages").alias("top_key_messages"))
    hour = F.sum("messages").over(Window.partitionBy("hour_start"))
    return found.withColumn("share", F.col("messages") / hour)


# --- keyed merge sink ------------------------------------------------------------------

MERGE_STORE = [f.name for f in B.BRONZE_SCHEMA.fields] + ["date", "time", "data_source"]
MERGE_COLUMNS = ["merge_key", "location", "recorded_timestamp", "available_spaces_int",
                 "ingestion_timestamp", "pipeline_run_id"]


def merge_micro_batch(target: str) -> Callable[[DataFrame, int], None]:
    """Merge one micro-batch into the bronze table with the bronze pick rule.

    The batch's winner per key competes with the target's row under the
    bronze order (latest landing first), in the touched dates only. Replaying a
    batch picks the same winners. The batch is read once and not held in memory.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        winners = latest_per_key(batch.select(*MERGE_STORE), ["merge_key"], B.DEDUP_ORDER)
        upsert(batch.sparkSession, target, winners, ["merge_key"], partition_by="recorded_date", order=B.DEDUP_ORDER)
    return write


def stream_merge_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Micro-batch upsert of the readings stream into the bronze table."""
    out, ckpt = _paths(spark, "stream_merge", out_dir, checkpoint)
    rows = gated_stream(reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    _run(rows.select(*MERGE_STORE).writeStream.option("checkpointLocation", ckpt)
         .foreachBatch(merge_micro_batch(out)))
    return spark.read.parquet(out).select(*MERGE_COLUMNS)


# --- late data ---------------------------------------------------------------------------

LATE_SCHEMA = "batch_id long, watermark timestamp, rows long, late_rows long, max_event_time timestamp"


class BatchLog(StreamingQueryListener):
    """What the engine reports about each micro-batch of the queries it watches:
    input rows, rows behind the watermark, and observed metrics."""

    def __init__(self):
        self.rows, self.ended = [], Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        seen = progress.observedMetrics.get("readings")
        if progress.numInputRows and seen:
            mark = progress.eventTime.get("watermark")
            late = sum(s.numRowsDroppedByWatermark for s in progress.stateOperators)
            self.rows.append((progress.batchId, None if not mark or mark.startswith("1970") else mark, seen["rows"], late, seen["newest"]))

    def onQueryTerminated(self, event) -> None:
        self.ended.set()


def stream_late_data(spark: SparkSession, data_dir: str, delay_hours: int = 24,
                     out_dir: str | None = None, checkpoint: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Land readings that arrive before the event-time watermark has passed them;
    count, per micro-batch, those that the engine dropped as late.

    The watermark follows the newest reading of earlier micro-batches by
    ``delay_hours``. Exact re-deliveries land once. One row per micro-batch, kept
    over restarts. A feed that is one file is one micro-batch, without late rows.
    """
    out, ckpt = _paths(spark, "stream_late", out_dir, checkpoint)
    rows = gated_stream(reading_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)).select(*INGEST_COLUMNS)
    on_time = (rows.observe("readings", F.count(F.lit(1)).alias("rows"), F.max("recorded_timestamp").alias("newest"))
               .withWatermark("recorded_timestamp", f"{delay_hours} hours").dropDuplicatesWithinWatermark(["merge_key", "ingestion_timestamp"]))
    log = BatchLog()
    spark.streams.addListener(log)
    try:
        _append_parquet(on_time, f"{out}/kept", ckpt)
        log.ended.wait(60)
    finally:
        spark.streams.removeListener(log)
    if log.rows:
        stats = spark.createDataFrame(log.rows, LATE_SCHEMA.replace("watermark timestamp", "watermark string"))
        upsert(spark, f"{out}/stats", stats.withColumn("watermark", F.to_timestamp("watermark")), ["batch_id"])
    return _read_or_empty(spark, f"{out}/stats", LATE_SCHEMA)
