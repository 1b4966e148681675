"""Live availability snapshots: per-fetch view, change detection between
fetch rounds, the process/skip decision, top movers and the latest state.

A fetch round is one ``pipeline_run_id``. Rounds are numbered densely in
fetch-time order (distributed numbering), and each round is compared with
the round numbered one less through an equi-join on the round number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occulake.operators.latest import latest_per_key
from occulake.operators.numbering import dense_ids
from occulake.session import prepare, work_dir
from occulake.sources.tables import read_table

VIEW_COLUMNS = [
    "parking_house_name", "pipeline_run_id", "available_spaces", "total_spaces", "occupied_spaces",
    "occupancy_percentage", "data_quality_status", "latitude", "longitude", "availability_status",
]

# Recommendation messages of the change decision, in report order.
MSG_HIGH_ACTIVITY = "High activity detected - consider increasing monitoring frequency"
MSG_NEW = "New locations detected"
MSG_LARGE = "Large occupancy changes detected - investigate peak hours"
MSG_QUIET = "No significant changes - consider reducing processing frequency"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "availability_snapshots")


def snapshot_view(snap: DataFrame) -> DataFrame:
    """Occupied spaces, share free, validity, coordinates and status per row."""
    # BIGINT arithmetic: feed values are not promised to be small.
    a, t = F.col("available_spaces").cast("long"), F.col("total_spaces").cast("long")
    parts = F.split(F.col("location"), ",")
    return snap.select(
        "parking_house_name", "pipeline_run_id", "available_spaces", "total_spaces",
        (t - a).try_cast("int").alias("occupied_spaces"),
        F.when(t > 0, a * 100.0 / t).otherwise(F.lit(0.0)).alias("occupancy_percentage"),
        F.when((a >= 0) & (t > 0) & (a <= t), "valid").otherwise("invalid").alias("data_quality_status"),
        F.trim(F.try_element_at(parts, F.lit(1))).alias("latitude"),
        F.trim(F.try_element_at(parts, F.lit(2))).alias("longitude"),
        F.when(a == 0, "full").when(a * 10 <= t, "almost_full").when(a * 2 <= t, "moderate")
        .otherwise("available").alias("availability_status"),
    )


def availability_snapshot_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_view(_snapshots(spark, data_dir))


def rounds(snap: DataFrame) -> DataFrame:
    """Fetch rounds numbered 1..n by fetch time, then run id."""
    r = snap.groupBy("pipeline_run_id").agg(F.min("ingestion_timestamp").alias("_fetched"))
    numbered = dense_ids(r, [F.col("_fetched").asc_nulls_last(), F.col("pipeline_run_id").asc()],
                         "round_no")
    return numbered.select("pipeline_run_id", "round_no")


def changes(snap: DataFrame) -> DataFrame:
    """New, removed and changed houses of each round against the round before."""
    rnd = rounds(snap)
    rows = snap.select("pipeline_run_id", "parking_house_name", "available_spaces").join(
        rnd, "pipeline_run_id"
    )
    cur = rows.select("round_no", "parking_house_name", F.col("available_spaces").alias("current_spaces"))
    prev = rows.select(
        (F.col("round_no") + 1).alias("round_no"), "parking_house_name",
        F.col("available_spaces").alias("previous_spaces"),
        F.lit(True).alias("_in_prev"),
    )
    both = cur.withColumn("_in_cur", F.lit(True)).join(prev, ["round_no", "parking_house_name"], "full_outer")
    kind = (
        F.when(F.col("_in_prev").isNull(), "new")
        .when(F.col("_in_cur").isNull(), "removed")
        .when(F.col("current_spaces").isNotNull() & F.col("previous_spaces").isNotNull()
              & (F.col("current_spaces") != F.col("previous_spaces")), "changed")
    )
    diff = both.withColumn("change_type", kind).where(F.col("change_type").isNotNull())
    names = rnd.select("round_no", "pipeline_run_id")
    prev_names = rnd.select((F.col("round_no") + 1).alias("round_no"),
                            F.col("pipeline_run_id").alias("previous_run_id"))
    # The inner join to the round names also drops "removed" rows that would
    # belong to a round after the last one.
    out = diff.join(names, "round_no").join(prev_names, "round_no", "left")
    return out.select(
        "pipeline_run_id", "previous_run_id", "parking_house_name", "change_type",
        "current_spaces", "previous_spaces",
        F.when(F.col("change_type") == "changed",
               (F.col("current_spaces").cast("long") - F.col("previous_spaces").cast("long"))
               .try_cast("int")).alias("change"),
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes(_snapshots(spark, data_dir))


def decisions(snap: DataFrame) -> DataFrame:
    """Per round: change totals, process/skip decision and messages."""
    rnd = rounds(snap)
    ch = changes(snap)
    per = ch.groupBy("pipeline_run_id").agg(
        F.count_if(F.col("change_type") == "new").alias("new_locations"),
        F.count_if(F.col("change_type") == "removed").alias("removed_locations"),
        F.count_if(F.col("change_type") == "changed").alias("_changed"),
        F.coalesce(F.sum(F.abs("change")), F.lit(0)).cast("long").alias("total_change_magnitude"),
    )
    houses = snap.groupBy("pipeline_run_id").agg(F.count(F.lit(1)).alias("_houses"))
    d = rnd.join(per, "pipeline_run_id", "left").join(houses, "pipeline_run_id", "left").fillna(
        0, ["new_locations", "removed_locations", "_changed", "total_change_magnitude"]
    )
    baseline = F.col("round_no") == 1
    new, removed, mag = F.col("new_locations"), F.col("removed_locations"), F.col("total_change_magnitude")
    d = d.withColumns({
        "change_type": F.when(baseline, "baseline").otherwise("delta"),
        "changed_locations": F.when(baseline, F.col("_houses")).otherwise(F.col("_changed")).cast("long"),
    })
    changed = F.col("changed_locations")
    has = (new > 0) | (removed > 0) | (changed > 0)
    d = d.withColumns({
        "has_changes": has,
        "should_process": (new > 0) | (removed > 0)
        | (changed >= F.greatest(F.lit(3), new * 2)) | (mag > 20),
        "recommendations": F.filter(F.array(
            F.when(changed > 10, F.lit(MSG_HIGH_ACTIVITY)),
            F.when(new > 0, F.lit(MSG_NEW)),
            F.when(mag > 50, F.lit(MSG_LARGE)),
            F.when(~has, F.lit(MSG_QUIET)),
        ), lambda x: x.isNotNull()),
    })
    return d.select(
        "pipeline_run_id", "change_type", "new_locations", "removed_locations", "changed_locations",
        "total_change_magnitude", "has_changes", "should_process", "recommendations",
    )


def persist_summaries(decided: DataFrame, folder: str) -> None:
    """Write each round's change summary as a JSON record with its decision."""
    decided.withColumn(
        "decision", F.when(F.col("should_process"), "processed").otherwise("skipped")
    ).write.mode("append").json(folder)


def snapshot_change_decision(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    decided = decisions(_snapshots(spark, data_dir))
    folder = folder or work_dir(spark, "change_summaries")
    persist_summaries(decided, folder)
    return decided


def top_changes(ch: DataFrame, k: int = 5) -> DataFrame:
    """Per round, the k changed houses with the largest absolute change."""
    w = Window.partitionBy("pipeline_run_id").orderBy(
        F.abs("change").desc(), F.col("parking_house_name").asc()
    )
    ranked = ch.where(F.col("change_type") == "changed").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "pipeline_run_id", "rank", "parking_house_name", "change", "current_spaces", "previous_spaces"
    )


def top_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_changes(changes(_snapshots(spark, data_dir)))


def latest_state(snap: DataFrame) -> DataFrame:
    """Compacted view: the newest fetched row per house."""
    cols = ["parking_house_name", "location", "available_spaces", "total_spaces", "last_updated",
            "ingestion_timestamp", "pipeline_run_id"]
    return latest_per_key(snap.select(*cols), ["parking_house_name"],
                          ["ingestion_timestamp", "pipeline_run_id"]).select(*cols)


def house_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_state(_snapshots(spark, data_dir))


def feed_coverage(snap: DataFrame) -> DataFrame:
    return snap.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("parking_house_name").alias("houses"),
        F.count_distinct(F.to_date("ingestion_timestamp")).alias("days"),
        F.min("ingestion_timestamp").alias("first_fetch"),
        F.max("ingestion_timestamp").alias("last_fetch"),
    )


def live_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_coverage(_snapshots(spark, data_dir))
