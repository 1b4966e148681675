"""Bring bronze, fact and report tables up to date with newly landed readings.

Only the new landings are read from the raw feed, and only dates whose rows
differ are written. A late reading can change more than its own date: it may lift
a location above the quality gate, or drop it, which adds or removes the facts of
every date on which the location reported. Those dates are rebuilt too, so the
tables always equal a full load of all readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.functions import parsing as P
from occulake.operators.merge import materialize, replace_partitions, write_table
from occulake.plans import bronze as B
from occulake.plans import silver as S
from occulake.plans.gold import performance_report
from occulake.session import AS_OF_DEFAULT, prepare, work_dir
from occulake.sources.tables import read_raw_readings

DATE = "recorded_date"
BRONZE = [f.name for f in B.BRONZE_SCHEMA.fields]
FACTS = [f.name for f in S.FACT_SCHEMA.fields]

#: Landings from this time on count as new by default.
SINCE = "2025-11-24"


def first_load(spark: SparkSession, raw: DataFrame, root: str, as_of: str = AS_OF_DEFAULT) -> None:
    """Write the tables bronze, locations, facts and report of ``raw`` under ``root``."""
    write_table(B.bronze_table(raw, placed=True).select(*BRONZE), f"{root}/bronze", DATE, dealt=True)
    bronze = B.read_bronze(spark, f"{root}/bronze")
    write_table(S.location_entities(bronze, as_of), f"{root}/locations")
    locations = S.read_locations(spark, f"{root}/locations")
    write_table(S.occupancy_facts(bronze, locations, placed=True).select(*FACTS), f"{root}/facts", DATE, dealt=True)
    write_table(performance_report(S.read_facts(spark, f"{root}/facts"), locations), f"{root}/report", DATE)


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Per date, how many keys only ``new`` has (added), only ``old`` has (removed)
    or both with other values (changed); dates without a difference give no row."""
    row = lambda frame, name: frame.select(DATE, key, F.struct(*sorted(c for c in new.columns if c not in (DATE, key))).alias(name))
    both = row(old, "_old").join(row(new, "_new"), [DATE, key], "full")
    count = lambda when, name: F.count_if(when).alias(name)
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).groupBy(DATE).agg(
        count(F.col("_old").isNull(), "added"), count(F.col("_new").isNull(), "removed"), count(F.col("_old").isNotNull() & F.col("_new").isNotNull(), "changed"))


def merged_readings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored and new bronze rows, the latest per merge key, and in ``_change`` whether
    the key is 'added', its row 'changed', or neither (null)."""
    order = [c for c in B.DEDUP_ORDER if c in BRONZE]
    row = F.struct(*order, *[c for c in BRONZE if c not in (*order, "merge_key", DATE)])
    rivals = stored.withColumn("_stored", F.lit(True)).unionByName(batch.withColumn("_stored", F.lit(False)))
    latest = B.with_merge_key(B.by_place(rivals.drop("merge_key"))).groupBy(*B.PART, "merge_key").agg(F.max(row).alias("_new"), F.max(F.when(F.col("_stored"), row)).alias("_old"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_old") != F.col("_new"), "changed")
    return latest.select("merge_key", DATE, "_new.*", change.alias("_change")).select(*BRONZE, "_change")


def replace_dates(target: str, new: DataFrame, dates: Sequence) -> None:
    """Make the given dates of a table hold the rows that the written table ``new`` has of them."""
    if dates:
        rows = new.where(F.col(DATE).isin(list(dates)))
        replace_partitions(rows, target, DATE, dates, dates_of(rows))


def dates_of(frame: DataFrame) -> list:
    return [r[0] for r in frame.select(DATE).distinct().collect()]


def replace_changed(spark: SparkSession, target: str, new: DataFrame, dates: Sequence, key: str) -> DataFrame:
    """Make the given dates of a table hold those of the written table ``new``; write only
    those that differ. Returns the `differences`, which are counted before anything is written."""
    old = spark.read.schema(new.schema).parquet(target).where(F.col(DATE).isin(list(dates)))
    found = materialize(differences(old, new, key), "table-differences")
    replace_dates(target, new, dates_of(found))
    return found


def load_new(spark: SparkSession, landed: DataFrame, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Take newly landed raw readings into the tables under ``root``.

    One row per date on which a table changed: bronze_added, bronze_changed,
    facts_added, facts_removed, report_changed, and the rows that the date now
    has in bronze and facts. Loading the same readings again changes nothing.
    """
    batch = materialize(B.bronze_table(landed).select(*BRONZE), "new-readings")
    stored = spark.read.schema(B.BRONZE_SCHEMA).parquet(f"{root}/bronze")
    merged = materialize(merged_readings(stored.where(F.col(DATE).isin(dates_of(batch))), batch), "merged-readings", DATE, dealt=True)
    change = F.col("_change")
    bronze_diff = merged.where(change.isNotNull()).groupBy(DATE).agg(F.count_if(change == "added").alias("added"), F.count_if(change == "changed").alias("changed"))
    replace_dates(f"{root}/bronze", merged.select(*BRONZE), dates_of(bronze_diff))

    bronze = B.read_bronze(spark, f"{root}/bronze")
    before = materialize(S.read_locations(spark, f"{root}/locations"), "locations-before")
    write_table(S.location_entities(bronze, as_of), f"{root}/locations")
    locations = S.read_locations(spark, f"{root}/locations")
    keys = lambda frame: frame.select("location_key")
    moved = keys(before).exceptAll(keys(locations)).union(keys(locations).exceptAll(keys(before)))
    affected = bronze.select(DATE, F.md5(P.clean_name("location")).alias("location_key")).join(moved, "location_key", "left_semi")
    dates = sorted({*dates_of(bronze_diff), *dates_of(affected)})

    of_dates = F.col(DATE).isin(dates)
    facts = materialize(S.occupancy_facts(bronze.where(of_dates), locations, placed=True).select(*FACTS), "new-facts", DATE, dealt=True)
    fact_diff = replace_changed(spark, f"{root}/facts", facts, dates, "occupancy_key")
    report = materialize(performance_report(facts, locations), "new-report", DATE)
    report_diff = replace_changed(spark, f"{root}/report", report.select(*[c for c in report.columns if c != DATE], DATE), dates, "location_key")

    zero = F.lit(0).cast("long")
    count = lambda frame, **columns: frame.select(DATE, *[columns.get(c, zero).alias(c) for c in CHANGES])
    total = F.col("added") + F.col("removed") + F.col("changed")
    changes = (count(bronze_diff, bronze_added=F.col("added"), bronze_changed=F.col("changed"))
               .union(count(fact_diff, facts_added=F.col("added"), facts_removed=F.col("removed"))).union(count(report_diff, report_changed=total))
               .groupBy(DATE).agg(*[F.sum(c).alias(c) for c in CHANGES]))
    rows = lambda frame, name: frame.where(of_dates).groupBy(DATE).agg(F.count(F.lit(1)).alias(name))
    return (changes.join(rows(bronze, "bronze_rows"), DATE, "left").join(rows(S.read_facts(spark, f"{root}/facts"), "fact_rows"), DATE, "left")
            .na.fill(0, ["bronze_rows", "fact_rows"]))


CHANGES = ["bronze_added", "bronze_changed", "facts_added", "facts_removed", "report_changed"]


def medallion_incremental_refresh(spark: SparkSession, data_dir: str, since: str = SINCE, root: str | None = None) -> DataFrame:
    """Load what landed before ``since``, then take in the rest and list what changed."""
    prepare(spark)
    root = root or work_dir(spark, "incremental")
    raw = read_raw_readings(spark, data_dir)
    first_load(spark, raw.where(F.col("ingestion_timestamp") < since), root)
    return load_new(spark, raw.where(F.col("ingestion_timestamp") >= since), root)
