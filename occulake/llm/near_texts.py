"""Near-duplicate documents by weighted MinHash over word shingles.

A document is a weighted set: its shingles of five words, each weighing its
count in the document times an inverse document frequency. Improved consistent
weighted sampling draws samples that two documents share with a probability
equal to their weighted Jaccard similarity. Samples are banded into buckets.
A sketch of each document bounds how alike two documents can be, so that only the
texts of pairs that may reach the threshold are fetched.
Documents of a bucket are compared exactly with one of them, which settles large
groups of copies at one comparison each. Where a bucket still holds several
groups, its documents are compared with all those of other groups, in blocks.
Verified links make groups.

The inverse document frequency makes a shingle weigh less the more documents
carry it: from 1 for a shingle of one document down to ``LEAST_WEIGHT`` for one of
all, or copies of one document would turn their own text into boilerplate. The
documents of every shingle are counted over the whole corpus, in hashed slots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occulake.llm.components import connected_components
from occulake.llm.staging import written
from occulake.llm.words import binaries, find_words, hash_runs, hash_spans, mix, signed, slices, text_bytes

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 11, 4

#: Parts into which a sketch divides a document's weight, and its rounding error.
SKETCH_PARTS, SKETCH_ERROR = 512, 0.002

#: Rounds in which a bucket is compared with one of its documents. Then sketches
#: of a block, when its groups are compared with each other, and texts that one
#: text is compared with at once.
LEADER_ROUNDS, BLOCK_SKETCHES, BLOCK_TEXTS = 2, 2000, 100

#: Slots in which the documents of a shingle are counted, as in feature hashing:
#: shingles that share a slot are counted together, which keeps the counts of any
#: corpus small enough for every task.
SLOTS = 1 << 21

#: Slots whose numbers are kept in one row.
ROW_SLOTS = 1 << 12

#: Documents added to the total, so that a few do not make all text common.
PRIOR_DOCUMENTS = 100
LEAST_WEIGHT = 0.9

_HASH_BITS = 48
_HASH = np.uint64((1 << _HASH_BITS) - 1)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, 48-bit shingle) of a slice as one sorted key, and
    their counts. A text of fewer than five words is one shingle."""
    words = find_words(data, bounds)
    text, size = words.text_of(), np.diff(words.first)
    run = hash_runs(words.hash, SHINGLE_WORDS)
    at = np.flatnonzero(np.arange(len(run)) + SHINGLE_WORDS <= words.first[text[:len(run)] + 1])
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    keys = np.concatenate([text[at].astype(np.uint64) << np.uint64(_HASH_BITS) | run[at] & _HASH,
                           short.astype(np.uint64) << np.uint64(_HASH_BITS) | hash_spans(words.hash, words.first[short], words.first[short + 1]) & _HASH])
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.diff(np.r_[first, len(keys)])


class Weights:
    """Shingle weights: counts times inverse document frequency."""

    def __init__(self, shingles: np.ndarray, documents: np.ndarray, total: int):
        """``documents`` holds the number of documents of each shingle or slot, out of ``total``."""
        self.by_slot = np.ones(SLOTS, np.float16)
        self.by_slot[_slot(shingles)] = _factors(documents, total)

    @property
    def factor(self) -> np.ndarray:
        """The factors below one, by slot."""
        return self.by_slot[self.by_slot < 1]

    def __call__(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts * self.by_slot[_slot(keys)].astype(np.float64)


def _factors(documents: np.ndarray, total: int) -> np.ndarray:
    """Inverse document frequencies of what so many documents carry, out of ``total``."""
    rarity = np.clip(1 - np.log(np.maximum(documents, 1)) / np.log(total + PRIOR_DOCUMENTS), 0, 1)
    return (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * rarity).astype(np.float16)


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(SLOTS - 1)).astype(np.int64)


def _slot_rows(part: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    """One row for each part of the slots, with its numbers as bytes."""
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array([n.tobytes() for n in numbers], pa.binary())], names=["part", "numbers"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per slot of a task's texts; part -1 counts all documents."""
    documents, total = np.zeros(SLOTS, np.int64), 0
    for batch in batches:
        total += batch.num_rows
        for _, _, data, bounds in slices(batch.column(0)):
            documents += np.bincount(_slot(shingles(data, bounds)[0]), minlength=SLOTS)
    yield _slot_rows([-1], np.array([[total]], "<u4"))
    rows = documents.astype("<u4").reshape(-1, ROW_SLOTS)
    part = np.flatnonzero(rows.any(axis=1))
    for start in range(0, len(part), 64):
        yield _slot_rows(part[start:start + 64], rows[part[start:start + 64]])


def _added_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all tasks' counts of one part."""
    total = np.zeros(1, "<i8")
    for batch in batches:
        for counts in batch.column("numbers"):
            total = total + np.frombuffer(counts.as_buffer(), "<u4")
    yield _slot_rows([key[0].as_py()], total[None])


def corpus_weights(texts: DataFrame) -> Weights:
    """Document frequencies of all shingles over all texts. Two bytes per slot
    come to the driver, however large the corpus is."""
    counts = written(texts.mapInArrow(_document_counts, "part int, numbers binary").groupBy("part").applyInArrow(_added_up, "part int, numbers binary"), "document-counts")
    total = sum(int.from_bytes(r.numbers, "little") for r in counts.where("part < 0").collect())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _slot_rows(batch.column(0), [_factors(np.frombuffer(n.as_buffer(), "<i8"), total) for n in batch.column(1)])

    weights = Weights(np.zeros(0, np.uint64), np.zeros(0, np.int64), total)
    for row in counts.where("part >= 0").mapInArrow(weigh, "part int, numbers binary").collect():
        weights.by_slot[row.part * ROW_SLOTS:(row.part + 1) * ROW_SLOTS] = np.frombuffer(row.numbers, np.float16)
    return weights


def weighted_samples(keys: np.ndarray, weights: np.ndarray, first: np.ndarray, samples: int) -> np.ndarray:
    """Consistent weighted samples, one row per text that starts at ``first``.

    For each sample and shingle, r and c follow Gamma(2, 1) and beta is uniform,
    all fixed by the shingle's hash; the smallest ln a = ln c - r (t - beta + 1)
    with t = floor(ln w / r + beta) wins. The result packs ln a over a hash of
    the shingle and t.
    """
    draws = np.random.default_rng(11).gamma(2, 1, (2, 1 << 16)).astype(np.float32)
    gamma, log_gamma = draws[0], np.log(draws[1])
    low = np.uint64(0xFFFF)
    log_weight, shingle = np.log(weights).astype(np.float32), keys & _HASH
    out = np.empty((len(first), samples), np.uint64)
    for k in range(samples):
        bits = mix(shingle * np.uint64(0x9E3779B97F4A7C15) + np.uint64((k + 1) * 0xC2B2AE3D27D4EB4F % (1 << 64)))
        r, beta = gamma[bits & low], (bits >> np.uint64(32) & low).astype(np.float32) / np.float32(65536)
        t = np.floor(log_weight / r + beta)
        log_a = log_gamma[bits >> np.uint64(16) & low] - r * (t - beta + np.float32(1))
        order = log_a.view(np.uint32)  # as an unsigned number in the same order
        order = np.where(order >> 31, ~order, order | np.uint32(1 << 31)).astype(np.uint64)
        name = (bits ^ (t.astype(np.int64).view(np.uint64) * np.uint64(0x9FB21C651E98DF25))) >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(order << np.uint64(32) | name, first)
    return out


def sketches(keys: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """The weight of each text's shingles, added up by parts of their hash."""
    text, part = keys >> np.uint64(_HASH_BITS), keys % np.uint64(SKETCH_PARTS)
    total = np.bincount((text * np.uint64(SKETCH_PARTS) + part).astype(np.int64), weights, texts * SKETCH_PARTS)
    with np.errstate(over="ignore"):
        return total.reshape(texts, SKETCH_PARTS).astype("<f2")


def may_reach(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether texts can be as similar as ``threshold``, by their sketches.

    Per part, texts share at most the smaller weight. A part too heavy for its
    number makes the answer yes.
    """
    left, right = left.astype(np.float32, copy=False), right.astype(np.float32, copy=False)
    both = np.minimum(left, right).sum(axis=-1)
    with np.errstate(invalid="ignore"):
        return ~(both < (threshold - SKETCH_ERROR) * (left.sum(axis=-1) + right.sum(axis=-1) - both))


def as_sketches(column: pa.Array) -> np.ndarray:
    return text_bytes(column)[0].view("<f2").reshape(len(column), SKETCH_PARTS)


def _signatures(weights: Weights):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(1)):
                keys, counts = shingles(data, bounds)
                text = (keys >> np.uint64(_HASH_BITS)).astype(np.int64)
                first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]][:len(text)])
                if not len(first):
                    continue
                value = weights(keys, counts)
                samples = weighted_samples(keys, value, first, BANDS * BAND_SAMPLES)
                sketch = sketches(keys, value, end - row)[text[first]].tobytes()
                start = np.arange(len(first) * BANDS) * BAND_SAMPLES
                buckets = hash_spans(samples.ravel(), start, start + BAND_SAMPLES) + np.tile(np.arange(BANDS, dtype=np.uint64), len(first))
                text = text[first]
                raw, at = memoryview(np.ascontiguousarray(data)), bounds.tolist()
                same = [hashlib.blake2b(raw[at[t]:at[t + 1]], digest_size=16).digest() for t in text.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + row)), pa.array(same, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * BANDS), signed(buckets)),
                     binaries(np.frombuffer(sketch, np.uint8), np.arange(len(text) + 1) * 2 * SKETCH_PARTS)], names=["id", "same", "buckets", "sketch"])
    return sign


def similarities(left: pa.Array, right: pa.Array, weights: Weights) -> np.ndarray:
    """Weighted Jaccard similarity of each row's two texts; 0 without words."""
    out = np.zeros(len(left))
    other, cuts = text_bytes(right)
    for row, end, data, bounds in slices(left):
        sides = []
        for part, edges in ((data, bounds), (other[cuts[row]:cuts[end]], cuts[row:end + 1] - cuts[row])):
            keys, counts = shingles(part, edges)
            sides.append((keys, weights(keys, counts)))
        (a, wa), (b, wb) = sides
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        total = lambda keys, w: np.bincount((keys >> np.uint64(_HASH_BITS)).astype(np.int64), w, end - row)
        both = total(a[i], np.minimum(wa[i], wb[j]))
        out[row:end] = both / np.maximum(total(a, wa) + total(b, wb) - both, 1e-12)
    return out


def _promising(threshold: float):
    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(may_reach(as_sketches(batch.column(2)), as_sketches(batch.column(3)), threshold)))
    return promising


def _both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (id, leader) with the value of each from ``values`` (id, value)."""
    return (pairs.join(values.toDF("id", "own"), "id").join(values.toDF("leader", "other"), "leader")
            .select("id", "leader", "own", "other"))


def _named_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of some documents. No others are moved."""
    named = written(ids.distinct(), "compared-ids")  # its size is then known
    return written(texts.join(named, "id", "left_semi"), "compared-texts")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (id, leader) with both texts."""
    return _both(pairs, _named_texts(pairs.select("id").union(pairs.select("leader")), texts))


def _verified(weights: Weights, threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = similarities(batch.column(2), batch.column(3), weights) >= threshold
            yield batch.select([0, 1]).filter(pa.array(keep))
    return verify


def _with_leaders(buckets: DataFrame) -> DataFrame:
    """Buckets of two documents or more, with the one that the others are
    compared with: the first or the last, so that it differs between buckets."""
    ends = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return buckets.join(ends.select("bucket", F.when(F.col("bucket") % 2 == 0, F.col("low")).otherwise(F.col("high")).alias("leader")), "bucket").select("id", "bucket", "leader")


def links_among(texts: pa.Array, group: np.ndarray, weights: Weights, threshold: float, asking: int = 0) -> list[tuple[int, int]]:
    """Pairs of texts that reach the threshold and join groups not yet joined.

    If ``asking`` is given, only the first so many texts are compared, each with
    those after them.
    """
    keys, values, owner, row = [], [], [], 0
    for row, _, data, bounds in slices(texts):
        found, counts = shingles(data, bounds)
        keys.append(found & _HASH)
        values.append(weights(found, counts))
        owner.append((found >> np.uint64(_HASH_BITS)).astype(np.int64) + row)
    value, owner = np.concatenate(values), np.concatenate(owner)
    distinct, column = np.unique(np.concatenate(keys), return_inverse=True)
    total, cuts = np.bincount(owner, value, len(texts)), np.searchsorted(owner, np.arange(len(texts) + 1))
    group, out = group.copy(), []
    for i in range(asking or len(texts) - 1):
        start = asking or i + 1
        if (group[start:] == group[i]).all():
            continue
        own, later = np.zeros(len(distinct)), slice(cuts[start], None)
        own[column[cuts[i]:cuts[i + 1]]] = value[cuts[i]:cuts[i + 1]]
        both = np.bincount(owner[later], np.minimum(own[column[later]], value[later]), len(texts))
        near = both >= threshold * np.maximum(total + total[i] - both, 1e-12)
        for j in np.flatnonzero(near[start:]) + start:
            if group[j] != group[i]:
                out.append((i, int(j)))
                group[group == group[j]] = group[i]
    return out


def _apart(buckets: DataFrame, groups: DataFrame, sketch: DataFrame, threshold: float) -> DataFrame:
    """All pairs (id, leader) of a bucket's documents that lie in different groups
    and may reach the threshold.

    Sketches are compared block by block. The largest group has blocks of its
    own, which are compared with the other blocks only: a few strays beside many
    copies cost little.
    """
    def promising(key: tuple, pair: pa.Table) -> pa.Table:
        found, ids = as_sketches(pair.column("sketch").combine_chunks()).astype(np.float32), pair.column("id").to_numpy()
        component, block = pair.column("component").to_numpy(), pair.column("block").to_numpy()
        one, other = np.flatnonzero(block == key[1].as_py()), np.flatnonzero(block == key[2].as_py())
        pairs = [np.zeros((0, 2), np.int64)]
        for i in one if (component != component[0]).any() else ():
            theirs = other[component[other] != component[i]]
            near = ids[theirs[may_reach(found[i], found[theirs], threshold)]]
            pairs.append(np.stack([np.full(len(near), ids[i]), near], axis=1))
        pairs = np.concatenate(pairs)
        return pa.table({"id": pairs.min(axis=1), "leader": pairs.max(axis=1)})

    placed = buckets.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", "bucket", F.coalesce("component", "id").alias("component"))
    # Two documents alone in a bucket have been compared with each other.
    size = (placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).groupBy("bucket")
            .agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("groups"), F.bit_xor("members").alias("members")).where("groups > 1 and all > 2")
            .dropDuplicates(["all", "members"]))  # buckets of the same documents
    blocks = lambda n: F.ceil(n / BLOCK_SKETCHES).cast("int")
    size = size.select("bucket", F.col("main.component").alias("main"), blocks(F.col("all") - F.col("main.n")).alias("others"), blocks(F.col("main.n")).alias("mains"))
    in_main, spread = F.col("component") == F.col("main"), F.xxhash64("id")
    block = F.when(in_main, F.col("others") + F.pmod(spread, "mains")).otherwise(F.pmod(spread, "others")).cast("int")
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    placed = placed.join(size, "bucket").join(sketch, "id").select("id", "component", "sketch", "bucket", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    placed = placed.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "component", "block", "sketch")
    return placed.groupBy("bucket", "i", "j").applyInArrow(promising, "id long, leader long").distinct()


def _links_of_each(pairs: DataFrame, texts: DataFrame, weights: Weights, threshold: float) -> DataFrame:
    """Pairs (id, leader) that reach the threshold, as far as they join groups.
    A document is compared with up to BLOCK_TEXTS others at once."""
    def compare(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by([("asks", "descending")])
        ids, asking = block.column("id").to_numpy(), int(pc.sum(block.column("asks")).as_py())
        found = links_among(block.column("text").combine_chunks(), np.arange(len(ids)), weights, threshold, asking)
        return pa.table({"id": pa.array([ids[i] for i, _ in found], pa.int64()), "leader": pa.array([ids[j] for _, j in found], pa.int64())})

    place = F.row_number().over(Window.partitionBy("id").orderBy("leader")) - 1
    placed = pairs.select(F.col("id").alias("of"), F.floor(place / BLOCK_TEXTS).alias("part"), "leader")
    placed = written(placed.select("of", "part", F.col("leader").alias("id"), F.lit(False).alias("asks"))
                     .union(placed.select("of", "part", "of", F.lit(True)).distinct()), "near-blocks")
    return placed.join(_named_texts(placed.select("id"), texts), "id").groupBy("of", "part").applyInArrow(compare, "id long, leader long")


def near_duplicates(documents: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose weighted Jaccard similarity reaches ``threshold``.

    One row per document: the id column, cluster_id (the smallest id that a
    chain of links reaches) and kept (whether it is the document's own id).
    Words are split at ASCII white space and compared as they are. Equal texts
    are one class and enter the comparison once. Null and blank texts are in no
    group; rows that repeat an id share their group; rows without an id are
    left out. Ids are whole numbers.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    weights = corpus_weights(texts.select("text"))
    signed_texts = written(texts.mapInArrow(_signatures(weights), "id long, same binary, buckets array<long>, sketch binary"), "signatures")
    first = signed_texts.groupBy("same").agg(F.min("id").alias("first_id"))
    members = signed_texts.select("id", "same").join(first, "same").select("id", "first_id").distinct()

    bucketed = signed_texts.join(first.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi").select("id", F.explode("buckets").alias("bucket")).distinct()
    met = shared = written(_with_leaders(bucketed), "buckets")
    sketch = written(signed_texts.join(met.select("id").distinct(), "id", "left_semi").select("id", "sketch").dropDuplicates(["id"]), "sketches")
    links = []
    for _ in range(LEADER_ROUNDS):
        met_pairs = met.where("id != leader").select("id", "leader").distinct()
        pairs = _with_texts(written(_both(met_pairs, sketch).mapInArrow(_promising(threshold), "id long, leader long"), "near-pairs"), texts)
        links.append(written(pairs.mapInArrow(_verified(weights, threshold), "id long, leader long"), "near-links"))
        met = written(_with_leaders(met.where("id != leader").join(links[-1], ["id", "leader"], "left_anti").select("id", "bucket")), "buckets")
    groups = written(connected_components(reduce(DataFrame.union, links)), "near-groups")
    apart = written(_apart(shared.select("id", "bucket"), groups, sketch, threshold), "near-pairs")
    links.append(written(_links_of_each(apart, texts, weights, threshold), "near-links"))

    found = documents.select(F.col(id_column)).where(F.col(id_column).isNotNull()).withColumn("id", F.col(id_column).cast("long"))
    merged = connected_components(reduce(DataFrame.union, links))
    group = (members.join(merged.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("id", F.coalesce("component", "first_id").alias("first_id")).groupBy("id").agg(F.min("first_id").alias("first_id")))
    return (found.join(group, "id", "left")
            .select(id_column, F.coalesce("first_id", "id").alias("cluster_id"), (F.coalesce("first_id", "id") == F.col("id")).alias("kept")))
