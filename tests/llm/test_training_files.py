"""Whitening, packed token files and fill-in-the-middle against plain restatements."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from occulake.llm import fill_in_middle, packed_tokens, whitening

ODD = [None, "", " \n\t ", "one", "ß 日本 é\r\n", " a b", "x" * 50_000, "same same same " * 4000, "a <P> b", "<S", "it's  <|endoftext|>\x85 '' 's"]


def triangle(rows):
    return np.linalg.qr(np.asarray(rows, float), mode="r")


@pytest.mark.parametrize("case", ["plain", "graded", "equal", "repeated", "constant", "one"])
def test_solver_finds_values_and_directions(case):
    rng = np.random.default_rng(1)
    plain = rng.normal(size=(200, 24))
    r = triangle({
        "plain": plain, "graded": plain * 10.0 ** -np.arange(0, 12, 0.5), "equal": np.linalg.qr(plain)[0], "repeated": np.repeat(np.eye(24)[:9], 4, axis=0),
        "constant": np.where(np.arange(24) == 5, 0, plain[:, [*range(23), 3]]), "one": plain[:, :1]}[case])
    diagonal, above, reflections = whitening.bidiagonalise(r)
    values = whitening.squared_singular_values(diagonal, above)
    expected = np.linalg.svd(r, compute_uv=False) ** 2
    assert np.abs(values - expected).max() < 1e-13 * expected[0]
    values = values[:8]
    assert (np.abs(values - expected[:8]) <= 1e-12 * expected[:8]).all()
    found = reflections @ whitening.directions(diagonal, above, values)
    assert np.abs(found.T @ found - np.eye(len(values))).max() < 1e-11
    assert np.abs(r.T @ (r @ found) - found * values).max() < 1e-13 * expected[0]


def test_whitening_equals_covariance_eigenvectors(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1]).tolist()
    rows += rows[:100] + [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = whitening.whiten(vectors.select("vec_id", whitening.as_whole_numbers("embedding")), 4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.array(rows[:400], np.float32).astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = ((n * x - total) / n @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    got = found.whitened.to_numpy().reshape(400, 4)
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-10)
    assert found.deviation.tolist() == np.repeat(((n * x - total) ** 2).sum(axis=1), 4).tolist() and set(found.n) == {n}
    assert found.explained[:4].tolist() == pytest.approx((values[::-1] / values.sum())[:4].tolist()) and found.identity_error.max() < 1e-12


def test_whitening_without_variance(spark):
    whole = lambda rows: spark.createDataFrame(rows, "id string, x array<long>")
    assert whitening.whiten(whole([])).count() == 0
    assert whitening.whiten(whole([("a", [1, 2]), ("b", [1, 2])])).count() == 0
    assert whitening.whiten(whole([("a", [1, 2]), ("b", [3, 2])])).select("id", "component").collect() == [("a", 1), ("b", 1)]
    model = whitening.Whitening(2, np.array([0]), np.zeros((1, 0)), np.zeros(0), 0.0)
    assert model.deviations(np.array([[1 << 30], [1 << 31]])) == [1 << 62, None]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 10_000, dtype=np.uint64).astype(np.uint32)
    ends = np.array([0, 1, 4095, 4096, 9000, 9000, 10_000])
    frame = packed_tokens.Frame(memoryview(b"before" + packed_tokens.write_frame(np.arange(7), ids, ends, bits)), 6)
    assert len(frame.packed) <= (10_000 + 64 * 3) * bits / 8
    for i, (a, b) in enumerate(zip([0, *ends], ends)):
        assert frame.document(i).tolist() == ids[a:b].tolist()


def test_token_files_hold_the_library_ids(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["'", "s", " ", "\n", "the", "É", "12", "!", " don't", "🎉"]) for _ in range(rng.randrange(30))) for _ in range(300)]
    rows = [(7 * i % 311, text, "x") for i, text in enumerate(texts)] + [(None, "left out", "x"), (7, "twice", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    packed_tokens.write_packed(documents, str(tmp_path / "tokens"), path, 2)
    found = packed_tokens.token_index(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    expected = sorted((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, text, _ in rows if i is not None for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids + [2]])
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    assert [r.doc_id for r in found] == [i for i, _, _ in expected]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    packed_tokens.write_packed(documents.limit(0), str(tmp_path / "none"), path, 2)
    assert packed_tokens.token_index(spark, str(tmp_path / "none")).count() == 0


def test_rank_index_is_exact():
    rng = np.random.default_rng(3)
    for offsets in (np.zeros(1, int), np.cumsum(rng.integers(0, 9, 50_000)), np.cumsum(rng.integers(0, 2, 9000) * 100_000), np.arange(30_000) * 7):
        index = fill_in_middle.RankIndex.fit(offsets)
        assert (index.find(np.arange(len(offsets))) == offsets).all()
    assert len(index.first) == 1


def moved_by_hand(key, text):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(tokens) + 1), other % (len(tokens) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or chosen % 100 >= 50:
        return len(tokens), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if order % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    rng = random.Random(2)
    texts = ODD * 6 + ["".join(rng.choice([" ", "\n", "a", "é", "日", "<", "P", ">", "M>"]) for _ in range(rng.randrange(60))) for _ in range(600)]
    documents = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n int")
    rows = fill_in_middle.fill_in_middle(documents).withColumn("restored", fill_in_middle.restored()).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [moved_by_hand(i, text) for i, text in enumerate(texts)]
    assert [r.restored for r in rows] == [text or "" for text in texts] and {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(documents.limit(0)).count() == 0
    assert fill_in_middle.fill_in_middle(documents.select(F.lit(None).cast("long").alias("doc_id"), "text")).count() == len(texts)
