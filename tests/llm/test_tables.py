"""Operators on pages, vectors, token files and sources, on small made-up rows."""

import hashlib
import struct

import numpy as np
import pytest

from occulake.llm import near_vectors, source_mixing, token_files, warc_archive
from occulake.llm.components import connected_components


def test_archive_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 60
    html = {5: long, 3: long, 9: long, 1: None, 2: "", 4: "short", 6: "short", 7: "<p>\r\n\r\n" * 4000}
    pages = spark.createDataFrame([(k, None if k == 4 else f"http://a.example/é {k}\r\n", v, "x") for k, v in html.items()], "page_id long, url string, html string, digest string")
    warc_archive.write_archive(pages, str(tmp_path / "archive"), "2025-01-01T00:00:00Z")
    rows = {r.page_id: r for r in warc_archive.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert len(rows) == len(html)
    for key, text in html.items():
        payload, row = (text or "").encode(), rows[key]
        revisit = key in (5, 9)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to, row.html) == (("revisit", 3, None) if revisit else ("response", None, text or ""))
    lead = next(f for f in (tmp_path / "archive").glob("part-*") if f.stat().st_size).read_bytes()[:4]
    assert struct.unpack("<I", lead)[0] == warc_archive.DICTIONARY_FRAME
    warc_archive.write_archive(pages.limit(0), str(tmp_path / "none"))


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    (tmp_path / "a").write_bytes(np.array([1, 2, 3, 4, 9, 9, 5, 9, 6, 7, 8, 1, 2, 3], "<u2").tobytes())
    (tmp_path / "b").write_bytes(np.array([9], "<u2").tobytes())
    (tmp_path / "c").write_bytes(b"")
    rows = token_files.count_tokens(spark, str(tmp_path), 9, block_tokens=block).orderBy("token_file", "document").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 4, True), (1, 5, 0, True), (2, 6, 1, True), (3, 8, 6, False), (0, 0, 0, True)]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(3, 16))
    found = np.concatenate([rng.normal(size=(200, 16)), *[c + spread * rng.normal(size=(n, 16)) for c, spread, n in zip(centre, (0.05, 0.25, 0.4), (700, 60, 40))]])
    rows = [(i, v.tolist()) for i, v in enumerate(found)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None, 1.0]), (5004, [1.0]), (5005, [2.0])]
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = found / np.linalg.norm(found, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert len(got) == len(rows)
    right = np.mean([got[i].n_links == n for i, n in enumerate(linked)])
    assert right > 0.95 and all(got[i].n_links <= n for i, n in enumerate(linked))
    assert [got[i].n_links for i in range(5000, 5006)] == [0, 0, 0, 0, 1, 1] and got[5005].component_id == 5004


def test_groups_of_copies_with_links_between(spark):
    rng = np.random.default_rng(2)
    a, b = np.eye(16)[0], 0.92 * np.eye(16)[0] + (1 - 0.92 ** 2) ** 0.5 * np.eye(16)[1]
    found = np.concatenate([np.repeat([a, b], 20, axis=0) + 1e-4 * rng.normal(size=(40, 16)), rng.normal(size=(300, 16))])
    rows = near_vectors.near_duplicate_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(found)], "vec_id long, embedding array<double>")).where("vec_id < 40").collect()
    assert {(r.component_id, r.n_links) for r in rows} == {(0, 39)}


def test_components(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(1, 2), (2, 1), (3, 3), (50, 1)] + [(100, i) for i in range(101, 400)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 1: 1, 2: 1, 50: 1, **{i: 100 for i in range(100, 400)}}


def _budgets(spark, leaves, budget, epochs, weights=None):
    depth = len(next(iter(leaves)))
    frame = spark.createDataFrame([(list(path), n) for path, n in leaves.items()], "path array<string>, tokens long")
    return {tuple(r.path): r.given for r in source_mixing.leaf_budgets(frame, depth, budget, epochs, weights).collect()}


def test_shortage_goes_to_siblings_first(spark):
    even = {(a, *b): 1 for a in ("web", "books") for b in ((), ("en",), ("de",))}
    given = _budgets(spark, {("web", "en"): 1000, ("web", "de"): 10, ("books", "en"): 1000}, 600, 1, even)
    assert given == {("web", "en"): 290, ("web", "de"): 10, ("books", "en"): 300}
    given = _budgets(spark, {("web", "en"): 20, ("web", "de"): 10, ("books", "en"): 1000}, 600, 2, even)
    assert given == {("web", "en"): 40, ("web", "de"): 20, ("books", "en"): 540}


def _poured(budget, room, weight):
    """Pour a budget over branches in rounds; the full ones leave."""
    given, left = dict.fromkeys(room, 0.0), {k for k in room if weight[k] > 0}
    while left:
        level = (budget - sum(given[k] for k in room if k not in left)) / sum(weight[k] for k in left)
        full = {k for k in left if room[k] <= level * weight[k]}
        given.update({k: room[k] for k in full} or {k: level * weight[k] for k in left})
        if not full:
            break
        left -= full
    return given


def test_budgets_equal_pouring_in_rounds(spark):
    rng = np.random.default_rng(3)
    leaves = {(None if i == 0 else f"s{i}",): int(n) for i, n in enumerate(rng.integers(0, 5000, 300))}
    weights = {path: float(w) for path, w in zip(leaves, rng.integers(0, 4, 300))}
    for budget in (0, 1000, 300_000, 10_000_000):
        given = _budgets(spark, leaves, budget, 2, weights)
        expected = _poured(min(budget, 2 * sum(leaves.values())), {k: 2.0 * n for k, n in leaves.items()}, weights)
        assert given.keys() == expected.keys() and all(abs(given[k] - expected[k]) < 1e-6 for k in given)


def test_mix_meets_budgets(spark):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 5 else None, "big" if i % 3 else "small", 1) for i in range(3000)] + [(9000, None, "en", "big", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int")
    weights = {("note", "en"): 3.0, ("note", None): 1.0, ("note", "en", "big"): 1.0, ("note", "en", "small"): 1.0}
    mixed = source_mixing.mix_sources(documents, budget=8000, weights=weights).toPandas()
    used = (mixed.n_tokens * mixed.copies).groupby([mixed.lang.fillna("-"), mixed.source]).sum()
    assert len(mixed) == len(rows) and mixed.copies.max() <= 4
    assert all(3000 - 7 <= used["en", s] <= 3000 for s in ("big", "small")) and 2000 - 14 <= used["-"].sum() <= 2000
    again = source_mixing.mix_sources(documents.repartition(7), budget=8000, weights=weights).toPandas()
    assert again.sort_values("doc_id").copies.tolist() == mixed.sort_values("doc_id").copies.tolist()
    assert source_mixing.mix_sources(documents.limit(0)).count() == 0
