"""Corpus jobs over the tables of a data folder, each with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.llm import (
    byte_bpe, fill_in_middle, language, line_quality, near_texts, near_vectors, packed_tokens, quality_rules,
    repeated_passages, source_mixing, warc_archive, whitening,
)
from occulake.session import table_path, work_dir

RANKS = "byte_bpe_multi_50k.tiktoken"

#: Tokenizer of the packed token files, and the id that ends each document there.
TOKENIZER, END_ID = "byte_bpe_50k.json", 2

#: Bytes that Spark hands to a Python worker at once. Its own limit of 64 MB
#: is held several times over in the executor and its workers.
BATCH_BYTES = 8 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of a data folder, in a session with small Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(parts: int, fold: int) -> Column:
    """Whether a document is in one of ``parts`` folds, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == fold


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def quality_model(spark: SparkSession, data_dir: str) -> line_quality.LineModel:
    """Line model learned from labelled documents outside the held-out fold."""
    return line_quality.train(*line_quality.labelled_sample(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~in_fold(3, 1)))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict for every document."""
    return quality_rules.rate_documents(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    path = work_dir(spark, "archive")
    warc_archive.write_archive(read(spark, data_dir, "pages"), path)
    return warc_archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(documents).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_texts.near_duplicates(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again and describe both."""
    encoded = byte_bpe.encode_documents(read(spark, data_dir, "documents"), ranks_path())
    return byte_bpe.decode_documents(encoded, ranks_path()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out third."""
    scores = line_quality.score_documents(read(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scores.select("doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted", "bad_lines")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    documents = read(spark, data_dir, "documents")
    model = language.train(*language.labelled_sample(documents, ~in_fold(4, 2), "doc_id", "text", "lang"))
    return language.identify(documents, model).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document for a corpus of the same size in which
    small sources weigh more."""
    return source_mixing.mix_sources(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 main directions of all embeddings, scaled to variance one."""
    return whitening.whiten(read(spark, data_dir, "embeddings").select("vec_id", whitening.as_whole_numbers("embedding").alias("x")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token files and list what they hold."""
    path = work_dir(spark, "packed-tokens")
    packed_tokens.write_packed(read(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return packed_tokens.token_index(spark, path)


def filled_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform half of the documents, and restore them to prove it lossless."""
    return fill_in_middle.fill_in_middle(read(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))
