"""Data-quality scoring and check suites.

Every table-level measure is computed with one aggregate per table (all
columns at once), never one query per column. Per-table results are tiny and
are unioned into one frame per measure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.functions import rules as R
from occulake.functions.rounding import round_ratio
from occulake.operators.merge import write_table
from occulake.plans import gold as G
from occulake.plans.marts import legacy_parking_insights
from occulake.plans.silver import silver_inputs
from occulake.session import AS_OF_DEFAULT, prepare, work_dir
from occulake.sources.tables import INPUT_TABLES, read_as_landed, read_table

PASS_COMPLETENESS = 0.95
PASS_UNIQUENESS = 0.99
PASS_FRESH_HOURS = 24


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    prepare(spark)
    return {name: read_as_landed(spark, data_dir, name) for name in INPUT_TABLES}


# --- completeness -------------------------------------------------------------------

def completeness(name: str, df: DataFrame) -> DataFrame:
    """Null count and completeness per column, plus the table's mean row '*'.

    One aggregate over the table gives every column's non-null count; the
    per-column rows and the mean row are all cut from that single row.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    rows = F.col("_rows")
    nulls = [rows - F.col(f"_nn{i}") for i in range(len(cols))]
    total_nulls = sum(nulls[1:], nulls[0])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), n.alias("null_count"),
                   (1.0 - F.try_divide(n, rows)).alias("_c")) for c, n in zip(cols, nulls)],
        # Mean of the column completeness values: 1 - all nulls / (rows * columns).
        F.struct(F.lit("*").alias("column_name"), total_nulls.alias("null_count"),
                 (1.0 - F.try_divide(total_nulls, rows * len(cols))).alias("_c")),
    )
    long = wide.select(F.lit(name).alias("table_name"), F.explode(entries).alias("e"), "_rows")
    out = long.select(
        "table_name", "e.column_name", "e.null_count", F.col("_rows").alias("rows"),
        F.when(F.col("_rows") == 0, F.lit(1.0)).otherwise(F.col("e._c")).alias("completeness"),
    )
    return out.withColumn("passed", F.col("completeness") >= PASS_COMPLETENESS)


def completeness_all(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([completeness(n, df) for n, df in tables.items()])


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness_all(_tables(spark, data_dir))


# --- freshness -------------------------------------------------------------------

def newest_time(name: str, df: DataFrame) -> Column:
    """The record time a table's freshness is measured on."""
    if name in ("raw_readings", "delta_batches"):
        return P.reading_timestamp("timestamp")
    if name == "availability_snapshots":
        return F.col("ingestion_timestamp")
    if name == "landed_feed":
        return P.eu_timestamp("dato", "klokkeslett")
    if name == "ingest_log":
        return F.timestamp_micros((F.col("timestamp") * 1_000_000).cast("long"))
    if name == "run_events":
        return P.iso_t_timestamp(F.get_json_object("line", "$.timestamp"))
    if name == "stored_files":
        return P.iso_created_at("created_at")
    if name == "retention_policies":
        return F.col("updated_at")
    if name == "cleanup_audit":
        return F.col("executed_at")
    return F.lit(None).cast("timestamp")


def freshness_score(h: Column) -> Column:
    """Piecewise score from hours since the newest record."""
    return (
        F.when(h <= 1, F.lit(1.0))
        .when(h <= 24, 1 - 0.3 * h / 24)
        .when(h <= 168, 0.7 - 0.4 * (h - 24) / 144)
        .otherwise(0.3 - F.least((h - 168) / 168, F.lit(0.3)))
    )


def _freshness_of(newest: Column, as_of: str) -> tuple[Column, Column, Column]:
    """(hours_old, score, status) from the newest record time."""
    h = (F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros(newest)) / 3.6e9
    score = F.when(newest.isNull(), F.lit(0.5)).otherwise(F.round(freshness_score(h), 3))
    status = F.when(newest.isNull(), "unknown").when(h <= PASS_FRESH_HOURS, "pass").otherwise("fail")
    return F.round(h, 1), score, status


def freshness(name: str, df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    newest = df.agg(F.max(newest_time(name, df)).alias("newest_at"))
    hours, score, status = _freshness_of(F.col("newest_at"), as_of)
    return newest.select(
        F.lit(name).alias("table_name"), "newest_at", hours.alias("hours_old"),
        score.alias("score"), status.alias("status"),
    )


def freshness_all(tables: dict[str, DataFrame], as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return _union([freshness(n, df, as_of) for n, df in tables.items()])


def dq_freshness(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return freshness_all(_tables(spark, data_dir), as_of)


# --- uniqueness --------------------------------------------------------------------

def key_column(df: DataFrame) -> str | None:
    """First column whose lower-cased name holds 'id' or 'key'."""
    for c in df.columns:
        low = c.lower()
        if "id" in low or "key" in low:
            return c
    return None


def uniqueness(name: str, df: DataFrame) -> DataFrame:
    key = key_column(df)
    if key is None:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("key_column"),
            F.lit(None).cast("long").alias("distinct_values"), "rows",
            F.lit(0.5).alias("score"), F.lit("unknown").alias("status"),
        )
    agg = df.agg(F.count_distinct(F.col(key)).alias("distinct_values"), F.count(F.lit(1)).alias("rows"))
    score, status = _uniqueness_of(F.col("distinct_values"), F.col("rows"))
    return agg.select(
        F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "distinct_values", "rows",
        score.alias("score"), status.alias("status"),
    )


def _uniqueness_of(distinct: Column, rows: Column) -> tuple[Column, Column]:
    """(score, status) from distinct key values and rows."""
    score = F.when(rows == 0, F.lit(1.0)).otherwise(round_ratio(distinct, rows, 3))
    return score, F.when(score >= PASS_UNIQUENESS, "pass").otherwise("fail")


def uniqueness_all(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([uniqueness(n, df) for n, df in tables.items()])


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return uniqueness_all(_tables(spark, data_dir))


# --- scores and alerts ---------------------------------------------------------------

def table_measures(name: str, df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Completeness, freshness and uniqueness of one table from a single scan."""
    cols = df.columns
    key = key_column(df)
    aggs = [F.count(F.lit(1)).alias("rows"),
            *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)],
            F.max(newest_time(name, df)).alias("_newest")]
    if key is not None:
        aggs.append(F.count_distinct(F.col(key)).alias("_distinct"))
    wide = df.agg(*aggs)
    rows = F.col("rows")
    nulls = [rows - F.col(f"_nn{i}") for i in range(len(cols))]
    total_nulls = sum(nulls[1:], nulls[0])
    comp = F.when(rows == 0, F.lit(1.0)).otherwise(
        1.0 - F.try_divide(total_nulls, rows * len(cols)))
    _, fresh, fresh_status = _freshness_of(F.col("_newest"), as_of)
    if key is None:
        uniq, uniq_status = F.lit(0.5), F.lit("unknown")
    else:
        uniq, uniq_status = _uniqueness_of(F.col("_distinct"), rows)
    return wide.select(
        F.lit(name).alias("table_name"), comp.alias("completeness"), "rows",
        (comp >= PASS_COMPLETENESS).alias("_comp_pass"),
        fresh.alias("freshness"), fresh_status.alias("_fresh_status"),
        uniq.alias("uniqueness"), uniq_status.alias("_uniq_status"),
    )


def table_scores(tables: dict[str, DataFrame], as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Overall score and grade per table; schema score over tables with rows.

    Each table is scanned once for all three measures. Validity and
    consistency need columns (timestamp, parking_zone and occupancy_rate
    together) that no input table has, so they are skipped.
    """
    j = _union([table_measures(n, df, as_of) for n, df in tables.items()])
    j = j.withColumn("overall_score",
                     (F.col("completeness") + F.col("freshness") + F.col("uniqueness")) / 3)
    # One row per input table: a window over the whole frame is bounded by
    # the table count and keeps the per-table scans single.
    j = j.withColumn("schema_score", F.avg(F.when(F.col("rows") > 0, F.col("overall_score")))
                     .over(Window.partitionBy()))
    return j.select(
        "table_name", "completeness", "freshness", "uniqueness", "overall_score",
        R.ladder("overall_score", R.TABLE_GRADE, R.TABLE_GRADE_DEFAULT).alias("grade"),
        "schema_score", "_comp_pass", "_fresh_status", "_uniq_status",
    )


SCORE_COLUMNS = ["table_name", "completeness", "freshness", "uniqueness", "overall_score", "grade",
                 "schema_score"]


def dq_table_scores(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return table_scores(_tables(spark, data_dir), as_of).select(*SCORE_COLUMNS)


def alerts(scores: DataFrame) -> DataFrame:
    """Critical/warning per table score, plus one warning per failed metric."""
    s = F.col("overall_score")
    entries = F.array(
        F.when(s < 0.7, F.struct(F.lit("*").alias("metric"), F.lit("critical").alias("severity"))),
        F.when((s >= 0.7) & (s < 0.8), F.struct(F.lit("*").alias("metric"), F.lit("warning").alias("severity"))),
        F.when(~F.col("_comp_pass"), F.struct(F.lit("completeness").alias("metric"), F.lit("warning").alias("severity"))),
        F.when(F.col("_fresh_status") == "fail", F.struct(F.lit("freshness").alias("metric"), F.lit("warning").alias("severity"))),
        F.when(F.col("_uniq_status") == "fail", F.struct(F.lit("uniqueness").alias("metric"), F.lit("warning").alias("severity"))),
    )
    out = scores.select("table_name", F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("a"))
    return out.select("table_name", "a.metric", "a.severity")


def dq_alerts(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    return alerts(table_scores(_tables(spark, data_dir), as_of))


# --- feed shape, source freshness, profile -------------------------------------------

EXPECTED_FEED_COLUMNS = ["timestamp", "parking_zone", "available_spaces", "total_spaces"]


def feed_shape(name: str, df: DataFrame) -> DataFrame:
    lower = {c.lower(): c for c in df.columns}
    found = sum(1 for c in EXPECTED_FEED_COLUMNS if c in lower)
    spaces = lower.get("available_spaces")
    if spaces is None:
        agg = df.agg(F.count(F.lit(1)).alias("rows")).select(
            "rows", F.lit(None).cast("boolean").alias("numeric"),
            F.lit(None).cast("boolean").alias("negative"))
    else:
        v = F.col(spaces).cast("string")
        is_int = v.rlike(P.INT_SHAPE)
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(), is_int)), F.lit(True)).alias("numeric"),
            F.coalesce(F.bool_or(F.when(is_int, P.int_text(v) < 0)), F.lit(False)).alias("negative"),
        )
    ok = (F.col("rows") > 0) & F.lit(found >= 2) & (
        F.lit(spaces is None) | (F.col("numeric") & ~F.col("negative")))
    return agg.select(
        F.lit(name).alias("table_name"), "rows", F.lit(found).cast("int").alias("found_columns"),
        F.lit(spaces).cast("string").alias("spaces_column"), "numeric", "negative",
        F.coalesce(ok, F.lit(False)).alias("accepted"),
    )


def dq_feed_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return _union([feed_shape(n, read_as_landed(spark, data_dir, n)) for n in ("landed_feed", "raw_readings")])


def source_freshness(name: str, df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    last = df.agg(F.max(P.ingest_timestamp("ingestion_timestamp")).alias("last_loaded_at"))
    age = (F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros("last_loaded_at")) / 6e7
    return last.select(
        F.lit(name).alias("table_name"), "last_loaded_at", age.alias("age_minutes"),
        F.when(age > 120, "error").when(age > 60, "warn").otherwise("pass").alias("status"),
        F.when((age >= 0) & (age < 5), "very recent").when(age > 60, "stale").otherwise("normal")
        .alias("ingest_note"),
    )


def dq_source_freshness(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    prepare(spark)
    return _union([source_freshness(n, read_table(spark, data_dir, n), as_of)
                   for n in ("raw_readings", "delta_batches")])


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    per = _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), F.lit(len(df.columns)).alias("columns"), "row_count")
        for n, df in tables.items()
    ]).withColumns({
        "has_data": F.col("row_count") > 0,
        "score": F.when(F.col("row_count") > 0, 100.0).otherwise(0.0),
    })
    total = per.agg(
        F.lit("*").alias("table_name"), F.sum("columns").cast("int").alias("columns"),
        F.sum("row_count").alias("row_count"), F.bool_or("has_data").alias("has_data"),
        F.avg("score").alias("score"),
    )
    return per.unionByName(total)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(_tables(spark, data_dir))


# --- layer check suite --------------------------------------------------------------

#: A day with fewer facts of a location is sparse.
SPARSE_DAY = 6

FACT_CATEGORIES = ["transport_hub", "city_center", "recreational", "residential"]


def suite_rules(as_of: str = AS_OF_DEFAULT) -> dict[str, dict[str, Column]]:
    """What makes a single row fail a check of the suite, by table and check."""
    lat, lon, hour = F.col("latitude_double"), F.col("longitude_double"), F.col("recorded_hour")
    score, category = F.col("overall_performance_score"), F.col("location_category")
    return {
        "bronze": {
            "bronze_null_fields": F.col("location").isNull() | F.col("recorded_timestamp").isNull() | F.col("available_spaces_int").isNull(),
            "bronze_coordinate_range": (lat.isNotNull() & ~lat.between(50, 75)) | (lon.isNotNull() & ~lon.between(0, 30)),
            "bronze_future": F.col("recorded_timestamp") > F.to_timestamp(F.lit(as_of)) + F.expr("INTERVAL 1 HOUR")},
        "facts": {"facts_peak_mismatch": F.col("is_peak_hour") != (hour.between(7, 9) | hour.between(16, 19))},
        "locations": {"locations_bad_category": ~category.isin(FACT_CATEGORIES) | category.isNull()},
        "report": {"report_score_range": score.isNotNull() & ~score.between(0, 100)},
    }


def check_suite(bronze: DataFrame, locations: DataFrame, facts: DataFrame, report: DataFrame,
                as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Failure counts of the layer checks; one scan per table where possible."""
    rules = suite_rules(as_of)
    count = lambda frame, name: frame.agg(*[F.count_if(fails).alias(check) for check, fails in rules[name].items()])
    b, fact_checks, cats, rep = count(bronze, "bronze"), count(facts, "facts"), count(locations, "locations"), count(report, "report")
    dup = bronze.groupBy("merge_key").count().agg(F.count_if(F.col("count") >= 2).alias("bronze_duplicate_key"))
    orphan = facts.join(locations.select("location_key"), "location_key", "left_anti").agg(F.count(F.lit(1)).alias("facts_orphan"))
    sparse = facts.groupBy("location_key", "recorded_date").count().agg(F.count_if(F.col("count") < SPARSE_DAY).alias("facts_sparse_day"))
    # (frame, [(check, layer), ...]): each one-row frame is scanned once.
    layout = [
        (dup, [("bronze_duplicate_key", "bronze")]),
        (b, [("bronze_null_fields", "bronze"), ("bronze_coordinate_range", "bronze"),
             ("bronze_future", "bronze")]),
        (orphan, [("facts_orphan", "silver")]),
        (fact_checks, [("facts_peak_mismatch", "silver")]),
        (sparse, [("facts_sparse_day", "silver")]),
        (cats, [("locations_bad_category", "silver")]),
        (rep, [("report_score_range", "gold")]),
    ]
    return _check_rows(layout).withColumns({
        "should_warn": F.col("failures") > 0,
        "should_error": F.col("failures") > 0,
    })


def _check_rows(layout: list[tuple[DataFrame, list[tuple[str, str]]]]) -> DataFrame:
    """One row per check from one-row frames of failure counts."""
    return _union([
        frame.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.lit(layer).alias("layer"),
                     F.col(name).cast("long").alias("failures"))
            for name, layer in checks
        ])).alias("c")).select("c.*")
        for frame, checks in layout
    ])


def dq_check_suite(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    bronze, locations, facts = silver_inputs(spark, data_dir, as_of, also=["merge_key"])
    report = G.performance_report(facts, locations)
    return check_suite(bronze, locations, facts, report, as_of)


# No reading can be older than the feed.
FEED_START = "2020-01-01 00:00:00"


def label_checks(bronze: DataFrame, report: DataFrame) -> DataFrame:
    """Readings older than the feed, and report rows whose labels their own figures contradict."""
    early = bronze.agg(F.count_if(F.col("recorded_timestamp") < F.to_timestamp(F.lit(FEED_START))).alias("bronze_before_feed"))
    mean, advice = F.col("avg_utilization_pct"), F.col("operational_recommendation")
    outside, above = F.lit(False), 100.01
    for floor, label in [*R.REPORT_STATUS, (0, R.REPORT_STATUS_DEFAULT)]:
        outside |= (F.col("utilization_status") == label) & ((mean < floor) | (mean >= above))
        above = floor
    labels = report.agg(
        F.count_if(outside).alias("report_status_mismatch"),
        F.count_if(((advice == "Consider Capacity Expansion") & (F.col("at_capacity_count") == 0))
                   | ((advice == "Address Peak Hour Constraints") & (F.col("peak_constraint_count") == 0)))
        .alias("report_advice_unfounded"))
    return _check_rows([(early, [("bronze_before_feed", "bronze")]),
                        (labels, [("report_status_mismatch", "gold"), ("report_advice_unfounded", "gold")])])


def dq_label_checks(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    bronze, locations, facts = silver_inputs(spark, data_dir, as_of)
    return label_checks(bronze, G.performance_report(facts, locations))


def consistency_rules(as_of: str = AS_OF_DEFAULT) -> dict[str, dict[str, Column]]:
    """What makes a row inconsistent, by table and check. Nulls fail no comparison."""
    now, read = F.to_timestamp(F.lit(as_of)), F.col("recorded_timestamp")
    before = lambda hours: read < now - F.make_interval(hours=F.lit(hours))
    outside = lambda c, low, high: ~F.col(c).between(low, high)
    mean, status, advice = F.col("avg_utilization_pct"), F.col("utilization_status"), F.col("operational_recommendation")
    demand, rate = F.col("recommendation"), F.col("avg_utilization_rate")
    return {
        "bronze": {"bronze_too_old": read < F.to_timestamp(F.lit(FEED_START)), "bronze_stale": before(24), "bronze_negative_spaces": F.col("available_spaces_int") < 0},
        "facts": {"facts_future": read > now + F.make_interval(hours=F.lit(1)), "facts_old": before(30 * 24),
                  "facts_utilization_range": outside("utilization_percentage", 0, 150)},
        "locations": {"locations_bounds": outside("latitude", 58, 60) | outside("longitude", 5, 6), "locations_capacity": outside("estimated_capacity", 1, 2000)},
        "report": {
            "report_status": ((status == "Critical - At Capacity") & (mean < 90)) | ((status == "Moderate - Good Utilization") & (mean >= 90)),
            "report_recommendation": ((advice == "Consider Capacity Expansion") & (F.col("at_capacity_count") == 0))
            | ((advice == "Address Peak Hour Constraints") & (F.col("peak_constraint_count") == 0)),
            "report_incomplete": F.col("overall_performance_score").isNull()},
        "insights": {"insights_recommendation": ((demand == "High Demand - Consider Expansion") & (rate < 80))
                     | ((demand == "Very Low Demand - Strategic Review Needed") & (rate > 40))},
    }


def consistency_checks(bronze: DataFrame, locations: DataFrame, facts: DataFrame, report: DataFrame, insights: DataFrame,
                       as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Rows outside time bounds and value ranges, without a score, or with labels
    that their own measures contradict; one scan per table."""
    frames = {"bronze": bronze, "locations": locations, "facts": facts, "report": report, "insights": insights}
    layout = [(frames[layer].agg(*[F.count_if(fails).alias(name) for name, fails in checks.items()]), [(name, layer) for name in checks])
              for layer, checks in consistency_rules(as_of).items()]
    failed = F.col("failures") > 0
    return _check_rows(layout).withColumns({"should_warn": failed, "should_error": failed})


def dq_consistency_checks(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    bronze, locations, facts = silver_inputs(spark, data_dir, as_of)
    return consistency_checks(bronze, locations, facts, G.performance_report(facts, locations), legacy_parking_insights(spark, data_dir), as_of)


#: What identifies a row of each table, and the values that its checks look at.
RECORDS = {
    "bronze": ("merge_key", ["location", "recorded_timestamp", "available_spaces_int", "latitude_double", "longitude_double"]),
    "facts": ("occupancy_key", ["recorded_timestamp", "utilization_percentage", "is_peak_hour"]),
    "locations": ("location_key", ["location_category", "latitude", "longitude", "estimated_capacity"]),
    "report": (None, ["avg_utilization_pct", "utilization_status", "operational_recommendation", "at_capacity_count", "peak_constraint_count", "overall_performance_score"]),
}


def failing_rows(bronze: DataFrame, locations: DataFrame, facts: DataFrame, report: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The record behind every failure of the suite and the consistency checks.

    One row per check and record, with the record's values as JSON. A table is
    scanned once for all checks of single rows.
    """
    day = F.concat_ws("_", "location_key", F.col("recorded_date").cast("string"))
    frames = {"bronze": bronze, "facts": facts, "locations": locations.withColumn("recorded_date", F.lit(None).cast("date")), "report": report}
    alone, related = suite_rules(as_of), consistency_rules(as_of)
    parts = []
    for layer, (key, values) in RECORDS.items():
        failed = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in (alone[layer] | related[layer]).items()]))
        parts.append(frames[layer].select(F.explode(failed).alias("check_name"), (F.col(key) if key else day).alias("record_key"), "recorded_date",
                                          F.to_json(F.struct(*values)).alias("detail")))
    note = lambda name, key, text: (F.lit(name).alias("check_name"), key.alias("record_key"), "recorded_date", text.alias("detail"))
    times = F.format_string("%d rows", "count")
    parts.append(bronze.groupBy("merge_key").agg(F.count(F.lit(1)).alias("count"), F.min("recorded_date").alias("recorded_date"))
                 .where("count > 1").select(*note("bronze_duplicate_key", F.col("merge_key"), times)))
    parts.append(facts.groupBy("location_key", "recorded_date").count().where(F.col("count") < SPARSE_DAY).select(*note("facts_sparse_day", day, times)))
    parts.append(facts.join(locations.select("location_key"), "location_key", "left_anti").select(*note("facts_orphan", F.col("occupancy_key"), F.col("location_key"))))
    return _union(parts)


def dq_failing_rows(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT, target: str | None = None) -> DataFrame:
    """Write the failing rows, one partition per check, and return them."""
    bronze, locations, facts = silver_inputs(spark, data_dir, as_of, also=["merge_key", "recorded_date"])
    found = failing_rows(bronze, locations, facts, G.performance_report(facts, locations), as_of)
    target = target or work_dir(spark, "failing-rows")
    write_table(found, target, "check_name")
    return spark.read.schema(found.schema).parquet(target).select(*found.columns)
