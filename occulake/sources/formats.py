"""Landing-folder readers by format, JSON feed files, and CSV export.

Every reader takes an explicit schema. A landing folder is read with one
Spark reader per supported format, each limited to its files by a
case-insensitive name pattern, so no file list passes through the driver.
Files of other formats are reported, not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occulake.sources.tables import RAW_READING_FIELDS, RAW_READINGS

# Supported landing formats by file extension.
READERS = {"csv": "csv", "json": "json", "parquet": "parquet", "parq": "parquet"}
# Known but unsupported extensions (avro needs an external package; excel is
# a single-machine format).
UNSUPPORTED = {"avro": "avro", "xlsx": "excel", "xls": "excel"}


def _ci_glob(ext: str) -> str:
    """Case-insensitive glob for files ending in ``.ext``."""
    return "*." + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in ext)


def _read_format(spark: SparkSession, folder: str, ext: str, schema: T.StructType) -> DataFrame:
    fmt = READERS[ext]
    r = spark.read.schema(schema).option("pathGlobFilter", _ci_glob(ext)).option(
        "recursiveFileLookup", "true")
    if fmt == "csv":
        r = r.option("header", "true").option("multiLine", "true").option("escape", '"')
    return r.format(fmt).load(folder)


def read_landing_folder(spark: SparkSession, folder: str,
                        schema: T.StructType = RAW_READINGS) -> DataFrame:
    """All readable rows of a mixed-format folder, with ``source_format``.

    CSV files need a header row; their empty fields read as null.
    """
    parts = []
    for ext, fmt in READERS.items():
        df = _read_format(spark, folder, ext, schema)
        parts.append(df.select(*[F.col(f.name) for f in schema.fields], F.lit(fmt).alias("source_format")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` with its lower-cased extension (content not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length"))
    name = F.element_at(F.split("path", "/"), -1)
    ext = F.when(name.contains("."), F.lower(F.element_at(F.split(name, r"\."), -1)))
    return files.withColumn("extension", ext)


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose extension no reader supports, with the reason."""
    f = landing_files(spark, folder)
    known = F.create_map(*[x for kv in UNSUPPORTED.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return f.where(~F.coalesce(F.col("extension").isin(list(READERS)), F.lit(False))).select(
        "path", "extension",
        F.coalesce(F.concat(F.lit("unsupported format: "), known[F.col("extension")]),
                   F.lit("unknown format")).alias("reason"),
    )


def ingest_landing_folder(spark: SparkSession, folder: str, rejects: str) -> DataFrame:
    """Rows of all readable files; the others are listed in the table ``rejects``."""
    rejected_files(spark, folder).write.parquet(rejects)
    return read_landing_folder(spark, folder)


JSON_FEED_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in RAW_READING_FIELDS]
    + [T.StructField("_corrupt_record", T.StringType())]
)


def _json_feed(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    schema = JSON_FEED_SCHEMA if mode == "PERMISSIVE" else RAW_READINGS
    return (spark.read.schema(schema).option("multiLine", "true")
            .option("mode", mode).option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("pathGlobFilter", _ci_glob("json")).json(folder)
            .withColumn("source_file", F.col("_metadata.file_path")))


def read_json_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of JSON feed files holding one object or a list of objects.

    A file that does not parse yields no rows; see ``json_feed_rejects``.
    """
    return _json_feed(spark, folder, "DROPMALFORMED").select(*RAW_READING_FIELDS, "source_file")


def json_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files that did not parse (quarantined, one row per file).

    A file that does not parse comes back as one record with every field
    null and its text in the corrupt-record column.
    """
    df = _json_feed(spark, folder, "PERMISSIVE")
    bad = F.col("_corrupt_record").isNotNull() & F.col("date").isNull()
    return df.where(bad).select("source_file").distinct()


def parse_json_feed(spark: SparkSession, folder: str, rejects: str) -> DataFrame:
    """Rows of the feed files that parse; the others are added to the table ``rejects``."""
    json_feed_rejects(spark, folder).write.mode("append").parquet(rejects)
    return read_json_feed(spark, folder)


def write_csv(df: DataFrame, folder: str) -> None:
    """CSV with a header line per file; nulls become empty fields."""
    df.write.mode("overwrite").option("header", "true").option("nullValue", "").option(
        "emptyValue", "").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", "true").csv(folder)
