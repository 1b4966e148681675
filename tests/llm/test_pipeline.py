"""Every stage of the corpus pipeline on odd rows, and the ids that it ends with."""

import random

import numpy as np
import pytest

import corpus_pipeline
from occulake.llm import byte_bpe, jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string, url string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "kept", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    shared = prose(1, 60)
    return [(1, prose(2, 80) + " " + shared), (2, shared + "\n" + prose(3, 80)), (3, prose(4, 90)), (4, prose(4, 90)), (5, None), (6, ""),
            (None, prose(5, 50)), (None, prose(6, 50)), (7, prose(7, 40)), (7, prose(7, 40)), (7, prose(8, 40)), (8, "x" * 40_000)]


def texts(frame):
    return sorted((r.doc_id or 0, r.text or "") for r in frame.collect())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns_of_odd_and_empty_tables(spark, tiny, rows, stage):
    found = stage(spark, table(spark, rows), tiny)
    assert found.columns == [part.split()[0] for part in SCHEMA.split(",")] and {r.n_words for r in found.collect()} <= {"kept"}
    assert stage(spark, table(spark, []), tiny).count() == 0


def test_duplicates_and_passages_leave_once(spark, tiny, rows):
    once = corpus_pipeline.keep_one_of_each_group(spark, table(spark, rows), tiny)
    assert texts(once) == sorted((i or 0, t or "") for i, t in dict.fromkeys(rows) if i != 4)
    cut = corpus_pipeline.cut_repeated_passages(spark, table(spark, rows[:2]), tiny).orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in cut] == [(rows[0][1], len(rows[0][1])), (prose(3, 80), len(prose(3, 80)))]


def test_ids_decode_to_the_texts(spark, tiny, rows):
    tokens = byte_bpe.read_ranks(jobs.ranks_path())
    found = corpus_pipeline.encode(spark, table(spark, rows), tiny).collect()
    decoded = sorted((r.doc_id or 0, b"".join(tokens[i] for i in np.frombuffer(r.token_ids, "<u4")).decode()) for r in found)
    assert decoded == sorted((i or 0, t or "") for i, t in rows)


def test_texts_alike_only_in_what_many_carry_are_all_kept(spark):
    # Eight texts share four fifths of their shingles, which is less by weight.
    shared = prose(20, 208)
    rows = [(i, f"{shared} " + prose(30 + i, 25)) for i in range(8)] + [(i, prose(30 + i, 12)) for i in range(8, 200)]
    assert corpus_pipeline.keep_one_of_each_group(spark, table(spark, rows), "").count() == 200
