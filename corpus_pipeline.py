"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept, as a table in the
cluster's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.llm import byte_bpe, jobs, line_quality, near_texts, repeated_passages, source_mixing
from occulake.llm.staging import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model rejects."""
    return line_quality.good_documents(docs, jobs.quality_model(spark, sf_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group.

    Rows without a doc_id are in no group and stay. Of rows that repeat a doc_id,
    one of each text stays.
    """
    dropped = near_texts.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of earlier documents; drop documents that held nothing else.
    A column n_chars, if there is one, follows the text."""
    aside = {c: f"_{c}" for c in repeated_passages.DIGEST if c in docs.columns}
    rest = repeated_passages.remove_repeats(docs.withColumnsRenamed(aside)).where("n_removed < n_words or n_words = 0")
    if "n_chars" in docs.columns:
        cut = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        rest = rest.withColumn("n_chars", cut.cast(docs.schema["n_chars"].dataType))
    return rest.drop(*repeated_passages.DIGEST).withColumnsRenamed({v: k for k, v in aside.items()}).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep nine tenths of the words, less of the sources that dominate; none twice.
    Rows without a doc_id cannot be chosen and stay."""
    left_out = source_mixing.mix_sources(docs, budget_share=0.9, epochs=1).where("copies = 0").select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (doc_id, token_ids as little-endian unsigned
    32-bit integers)."""
    return byte_bpe.encode_documents(docs, jobs.ranks_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
