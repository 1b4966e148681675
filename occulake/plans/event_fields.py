"""Which fields the run log's events carry, day by day.

Producers add, drop and retype fields without notice. Events are read as variants,
so no schema has to be declared or changed for a new field to show up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.operators.merge import materialize, write_table
from occulake.session import prepare, work_dir
from occulake.sources.tables import read_table


def read_events(lines: DataFrame) -> DataFrame:
    """Lines with their JSON object as a variant ``event``, null for anything else."""
    value = F.try_parse_json("line")
    return lines.select("line", F.when(F.schema_of_variant(value).startswith("OBJECT"), value).alias("event"))


def fields_by_day(lines: DataFrame) -> DataFrame:
    """One row per day and top-level field: events that carry it, types, and change.

    change compares a day with the last one before it that has events: appeared,
    retyped, vanished (0 events, types of the day before) or null. The first day
    has no change, nor have events without a readable time, which share a null day.
    A JSON null is of type VOID, and by itself retypes nothing.
    """
    events = read_events(lines).where("event is not null").withColumn(
        "day", F.to_date(P.iso_t_timestamp(F.try_variant_get("event", "$.timestamp", "string"))))
    fields = events.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("event").outer()))
    per_day = materialize(
        fields.groupBy("day", F.col("key").alias("field"))
        .agg(F.count(F.lit(1)).alias("events"), F.array_sort(F.collect_set(F.schema_of_variant("value"))).alias("types")),
        "event-fields")
    # One row per day: this window is bounded by the calendar.
    days = per_day.where("day is not null").select("day").distinct()
    days = days.select("day", F.lead("day").over(Window.orderBy("day")).alias("next"), F.lag("day").over(Window.orderBy("day")).isNull().alias("first"))
    before = (per_day.join(days.where("next is not null"), "day")
              .select(F.col("next").alias("day"), "field", F.col("types").alias("types_before")))
    known = lambda types: F.array_remove(types, "VOID")
    retyped = (F.size(known("types")) > 0) & (F.size(known("types_before")) > 0) & (known("types") != known("types_before"))
    change = (F.when(F.col("day").isNull() | F.col("first"), None).when(F.col("types_before").isNull(), "appeared")
              .when(F.col("types").isNull(), "vanished").when(retyped, "retyped"))
    return (per_day.join(before, ["day", "field"], "full").join(days.select("day", "first"), "day", "left")
            .select("day", "field", F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    F.coalesce("types", "types_before").alias("types"), change.alias("change")))


def event_field_changes(spark: SparkSession, data_dir: str, unreadable: str | None = None) -> DataFrame:
    """Fields of the run log by day; lines that hold no JSON object go to a table of their own."""
    prepare(spark)
    lines = read_table(spark, data_dir, "run_events")
    write_table(read_events(lines).where("event is null").select("line"), unreadable or work_dir(spark, "unreadable-events"))
    return fields_by_day(lines)
