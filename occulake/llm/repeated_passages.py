"""Substring deduplication: remove passages that an earlier document holds too.

Seed and extend. Winnowing picks the smallest hash of a few words (the anchor)
out of every stretch of ``min_words`` words, so equal stretches share their
anchor. Documents are joined on anchors that at least two of them hold. From an
anchor a match extends both ways over its run, the stretches that chose this
anchor; runs overlap, so the extensions of neighbouring anchors join up to the
maximal repeats. Where all runs of an anchor are alike, their whole length
repeats. Where they differ, the extension stops somewhere within the run and
each of its stretches is looked up by its own hash. No two documents are ever
paired, so a passage that a third of all documents share costs as much as any
other text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occulake.llm.staging import written
from occulake.llm.words import Words, find_words, hash_runs, hash_spans, ragged, signed, slices, word_bounds

#: Words of an anchor; the stretch length bounds it from above.
ANCHOR_WORDS = 5

DIGEST = ("n_words", "n_removed", "kept_sha256")


def anchor_runs(words: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """(text, anchor hash, first stretch, last stretch) of each run of a slice.

    A stretch is known by the number of its first word in the slice.
    """
    size = min(ANCHOR_WORDS, min_words)
    low = hash_runs(words.hash, size)
    reach, left = 1, min_words - size + 1
    while reach < left:  # minimum over the anchors of each stretch
        step = min(reach, left - reach)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        reach += step
    text = words.text_of()[:len(low)]
    start = np.flatnonzero(np.arange(len(low)) + min_words <= words.first[text + 1])
    if not len(start):
        return text[:0], low[:0], start, start
    new = np.flatnonzero(np.r_[True, (np.diff(start) > 1) | (low[start[1:]] != low[start[:-1]]) | (text[start[1:]] != text[start[:-1]])])
    first, last = start[new], start[np.r_[new[1:], len(start)] - 1]
    return text[first], low[first], first, last


def _anchors(min_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, bounds in slices(batch.column(1)):
                words = find_words(data, bounds)
                text, anchor, first, last = anchor_runs(words, min_words)
                content = hash_spans(words.hash, first, last + min_words)
                begin = first - words.first[text]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(text + row)) for c in (0, 2)), signed(anchor), signed(content), pa.array(begin << 32 | (begin + last - first))],
                    names=["id", "variant", "anchor", "content", "run"])
    return find


def _stretches(min_words: int):
    """Hashes of the stretches of runs whose extent is open."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(1)):
                words, runs = find_words(data, bounds), batch.column(3).slice(row, end - row)
                text = np.repeat(np.arange(end - row), runs.value_lengths().to_numpy())
                run = runs.flatten().to_numpy()
                begin, count = run >> 32, (run & 0xFFFFFFFF) - (run >> 32) + 1
                at = ragged(begin, count)
                text = np.repeat(text, count)
                first = at + words.first[text]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(text + row)) for c in (0, 2)), signed(hash_spans(words.hash, first, first + min_words)), pa.array(at << 32 | at)],
                    names=["id", "variant", "stretch", "run"])
    return find


def _cut(min_words: int):
    """Cut the words that runs cover out of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed, digest = [], [], [], []
            for text, runs in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = (text or "").encode("utf-8", "surrogatepass")
                if not runs.is_valid:
                    words = raw.split()
                    total.append(len(words))
                    removed.append(0)
                    kept.append(text)
                    digest.append(hashlib.sha256(b" ".join(words)).hexdigest())
                    continue
                data = np.frombuffer(raw, np.uint8)
                start, end = word_bounds(data, np.array([0, len(data)]))
                run = runs.values.to_numpy()
                edge = np.zeros(len(start) + 1, np.int64)
                np.add.at(edge, run >> 32, 1)
                np.add.at(edge, (run & 0xFFFFFFFF) + min_words, -1)
                gone = np.cumsum(edge)[:-1] > 0
                # With a word goes the white space after it.
                change = np.zeros(len(data) + 1, np.int8)
                flips = np.flatnonzero(np.diff(np.r_[False, gone]))
                change[start[flips]] = 1
                rest = data[np.cumsum(change[:-1]) % 2 == 0].tobytes()
                total.append(len(start))
                removed.append(int(gone.sum()))
                kept.append(rest.decode("utf-8", "surrogatepass"))
                digest.append(hashlib.sha256(b" ".join(rest.split())).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.string()), *batch.columns[2:], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string())],
                names=[str(i) for i in range(batch.num_columns + 2)])
    return cut


def remove_repeats(documents: DataFrame, min_words: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word that lies in a stretch of ``min_words`` words which also
    starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space, compared as they
    are. Stretches are judged on the texts as given, not on what is left of
    them. Returns the rows of ``documents`` with the text cut (the rest laid out
    as before; null stays null) and n_words, n_removed and kept_sha256 (of the
    words left, joined by one space), which replace columns of these names. Shorter texts keep all words. Repeats within one
    document stay. Rows that repeat an id count as one document for the
    comparison, each cut by its own runs; rows without an id are returned whole. Ids are whole numbers.
    Equality is judged by 64-bit hashes of whole stretches.
    """
    key = F.col(id_column).cast("long")
    # Texts that share an id are told apart by a hash, all others by 0.
    shared_ids = written(documents.groupBy(key.alias("id")).agg(F.min(F.xxhash64(text_column)).alias("a"), F.max(F.xxhash64(text_column)).alias("b"))
                         .where("id is not null and a < b").select("id", F.lit(True).alias("shared_id")), "shared-ids")
    variant = F.when(F.col("shared_id"), F.xxhash64("text")).otherwise(0).alias("variant")
    texts = documents.select(key.alias("id"), F.col(text_column).alias("text")).where("id is not null").join(shared_ids, "id", "left").select("id", "text", variant)
    runs = texts.mapInArrow(_anchors(min_words), "id long, variant long, anchor long, content long, run long")
    shared = written(
        runs.groupBy("anchor").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.min("content").alias("a"), F.max("content").alias("b"))
        .where("first_id < last_id").select("anchor", "first_id", (F.col("a") == F.col("b")).alias("alike")), "shared-anchors")
    seeded = written(
        runs.select("anchor", "id", "variant", "run").join(shared, "anchor").where("not alike or id > first_id").select("id", "variant", "run", "alike"), "seeded-runs")

    open_runs = seeded.where("not alike").groupBy("id", "variant").agg(F.collect_list("run").alias("runs"))
    stretches = written(texts.join(open_runs, ["id", "variant"]).select("id", "text", "variant", "runs")
                        .mapInArrow(_stretches(min_words), "id long, variant long, stretch long, run long"), "stretches")
    repeated = (stretches.groupBy("stretch").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id"))
    found = stretches.join(repeated.select("stretch", "first_id"), "stretch").where("id > first_id").select("id", "variant", "run")
    gone = seeded.where("alike").select("id", "variant", "run").union(found).groupBy("id", "variant").agg(F.collect_list("run").alias("runs"))
    others = [c for c in documents.columns if c not in (text_column, *DIGEST)]
    joined = (documents.withColumn("_key", key).join(shared_ids.toDF("_key", "_shared"), "_key", "left")
              .withColumn("_variant", F.when(F.col("_shared"), F.xxhash64(text_column)).otherwise(0))
              .join(gone.toDF("_key", "_variant", "_runs"), ["_key", "_variant"], "left").select(text_column, "_runs", *others))
    kinds = T.StructType([joined.schema[text_column], *(joined.schema[c] for c in others), *(T.StructField(c, T.StringType() if c == DIGEST[-1] else T.LongType()) for c in DIGEST)])
    return joined.mapInArrow(_cut(min_words), kinds).select(*[c for c in documents.columns if c not in DIGEST], *DIGEST)
