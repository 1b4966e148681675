"""Recall of the near-duplicate search against all pairs, on families of edited texts."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from occulake.llm import near_texts


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(60):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(60, 300))]
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                edited[rng.randrange(len(edited))] = f"new{rng.random()}"
            texts.append(" ".join(edited))
    shingles = [collections.Counter(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    carried = collections.Counter(s for found in shingles for s in found)
    most = math.log(len(texts) + near_texts.PRIOR_DOCUMENTS)
    weigh = lambda found: sum(n * (1 - (1 - near_texts.LEAST_WEIGHT) * math.log(carried[s]) / most) for s, n in found.items())
    group, near = list(range(len(texts))), 0
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if weigh(a & b) >= 0.8 * weigh(a | b):
                near += 1
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(k for k, h in enumerate(group) if h == g) for g in set(group)}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.cluster_id for r in near_texts.near_duplicates(documents).collect()}
    right = np.mean([found[i] == smallest[g] for i, g in enumerate(group)])
    assert near > 100 and right >= 0.98


def test_sketches_bound_the_similarity():
    rng = np.random.default_rng(1)
    keys = np.sort(rng.choice(1 << 20, 4000, replace=False).astype(np.uint64))
    a, b = keys[:3000], keys[300:3300]
    one, other = (near_texts.sketches(k, np.ones(3000), 1) for k in (a, b))
    assert near_texts.may_reach(one, other, 2700 / 3300).all() and not near_texts.may_reach(one[:, ::-1], np.roll(other, 7) * 2, 0.8).any()
    heavy = near_texts.sketches(keys, np.full(len(keys), 1e5), 1)
    assert near_texts.may_reach(heavy, heavy, 0.8).all()


def test_every_shingle_weighs_less_the_more_documents_carry_it(spark):
    carried = {"one": 1, "three": 3, "ten": 10, "all": 400}
    texts = [(" ".join(f"{name}{k}" for name, n in carried.items() if i < n for k in range(5)),) for i in range(400)]
    weights = near_texts.corpus_weights(spark.createDataFrame(texts, "text string").repartition(7))
    data = [np.frombuffer(" ".join(f"{name}{k}" for k in range(5)).encode(), np.uint8) for name in carried]
    found = [weights(*near_texts.shingles(d, np.array([0, len(d)])))[0] for d in data]
    assert found == sorted(found, reverse=True) and len(set(found)) == 4
    assert found[0] == 1 and abs(found[-1] - near_texts.LEAST_WEIGHT) < 0.01


def test_counts_of_many_shingles_take_few_rows():
    text = " ".join(f"w{i}" for i in range(20_000))
    batch = pa.RecordBatch.from_arrays([pa.array([text, text, None])], names=["text"])
    rows = [row for found in near_texts._document_counts(iter([batch])) for row in found.to_pylist()]
    counted = {row["part"]: np.frombuffer(row["numbers"], "<u4") for row in rows}
    assert len(rows) == len(counted) <= near_texts.SLOTS // near_texts.ROW_SLOTS + 1
    assert counted.pop(-1).tolist() == [3] and sum(n.sum() for n in counted.values()) == 2 * 19_996


def test_comparisons_of_a_bucket_grow_no_faster_than_its_documents(spark):
    rng = np.random.default_rng(3)
    texts = {k: " ".join(f"w{w}" for w in rng.permutation(400)[:200]) for k in range(900)}  # alike in words, not in shingles
    texts[900] = texts[7] + " end"
    documents = spark.createDataFrame(list(texts.items()), "id long, text string")
    keys = {k: near_texts.shingles(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)])) for k, t in texts.items()}
    sketch = spark.createDataFrame([(k, bytearray(near_texts.sketches(*found, 1).tobytes())) for k, found in keys.items()], "id long, sketch binary")
    bucket = documents.select("id", F.lit(5).cast("long").alias("bucket"))
    groups = spark.createDataFrame([], "node long, component long")
    assert [tuple(r) for r in near_texts._apart(bucket, groups, sketch, 0.8).collect()] == [(7, 900)]
    pairs = spark.createDataFrame([(7, 900), (7, 8), *((3, k) for k in range(4, 300))], "id long, leader long")
    weights = near_texts.Weights(np.zeros(0, np.uint64), np.zeros(0, np.int64), 901)
    assert [tuple(r) for r in near_texts._links_of_each(pairs, documents, weights, 0.8).collect()] == [(7, 900)]
