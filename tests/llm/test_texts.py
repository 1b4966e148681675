"""Text operators against plain restatements, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from occulake.llm import byte_bpe, language, line_quality, near_texts, quality_rules, repeated_passages
from occulake.llm.pieces import SPLIT_PATTERN, PieceMemory
from occulake.llm.words import slices

SCHEMA = "doc_id long, text string, n_words string, id string"


def documents(spark, texts, first=0):
    """Rows with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i + first, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \n\t ", "one", "ß 日本 é", " a b", "x" * 50_000, "same same same " * 4000]


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_reference_encoder(tokens):
    rng = random.Random(2)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "É", "1", "²", "!", "''", " ", "　", "日本", " the", "don't", "\x1c", "🎉"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(5000)] + ODD
    coder = byte_bpe.ByteBpe(tokens, byte_bpe.vocabulary_hash(tokens))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    found = []
    for _, _, data, bounds in slices(pa.array(texts)):
        ids, cuts = coder.encode(data, bounds)
        assert b"".join(tokens[i] for i in ids) == data.tobytes()
        found += [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])]
    assert found == [plain.encode_ordinary(t or "") for t in texts]


def test_token_ids_decode_to_their_texts(spark, tokens):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(documents(spark, [*ODD, "one"]), path)
    rows = {r.doc_id: r for r in byte_bpe.decode_documents(encoded, path).collect()}
    assert len(rows) == len(ODD) + 1 and rows[0].token_ids == b"" and rows[3].token_ids == rows[len(ODD)].token_ids
    for i, text in enumerate(ODD):
        assert rows[i].decoded == (text or "").encode()
        assert b"".join(tokens[k] for k in np.frombuffer(rows[i].token_ids, "<u4")) == rows[i].decoded
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, []), path), path).count() == 0
    short = byte_bpe.encode_documents(documents(spark, [*ODD, "one"]), path, token_bytes=2).collect()
    assert all(np.frombuffer(r.token_ids, "<u2").tolist() == np.frombuffer(rows[r.doc_id].token_ids, "<u4").tolist() for r in short)
    with pytest.raises(ValueError):
        byte_bpe.encode_documents(documents(spark, []), path, token_bytes=1)


def test_piece_memory_stays_within_its_limit():
    memory, rng = PieceMemory(10_000), random.Random(1)
    for _ in range(40):
        pieces = [str(rng.randrange(3000)).encode() for _ in range(200)]
        end = np.cumsum([len(p) for p in pieces])
        hashes = np.array([int(p) * 7919 % 3001 for p in pieces], np.uint64)
        ids, count = memory.look_up(np.frombuffer(b"".join(pieces), np.uint8), np.append(0, end[:-1]), end, hashes, lambda new: [list(p) for p in new])
        assert bytes(ids.tolist()) == b"".join(pieces) and count.tolist() == [len(p) for p in pieces]
        assert 20 * len(memory.keys) + 4 * len(memory.ids) < 10_000 + 200 * 36


def passages_by_hand(rows, size=13):
    seen, out = {}, {}
    for key, text in rows:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i:i + size]), key) < key:
                gone.update(range(i, i + size))
        out[key] = (len(words), len(gone), hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest())
    return out


def test_repeated_passages(spark):
    shared = prose(1, 30)
    texts = [prose(9, 60), shared, prose(2, 20) + "\n" + shared + " " + prose(3, 20), " ".join(shared.split()[3:16]), " ".join(shared.split()[3:15]),
             " ".join(shared.split()[:14]) + " changed " + " ".join(shared.split()[15:]), shared, *ODD, *ODD] + [prose(i, 40, 3) for i in range(40)]
    found = repeated_passages.remove_repeats(documents(spark, texts))
    assert found.columns == ["doc_id", "text", "id", "n_words", "n_removed", "kept_sha256"]
    rows = {r.doc_id: r for r in found.collect()}
    assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in rows.items()} == passages_by_hand(enumerate(texts))
    assert rows[2].text.split() == (prose(2, 20) + " " + prose(3, 20)).split() and rows[7].text is None


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    shared, other = prose(1, 30), prose(2, 80)
    rows = [(1, shared), (2, prose(3, 40) + " " + shared), (2, other), (2, "short"), (None, shared)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text.strip()) for r in found) == sorted([(1, 0, shared), (2, 30, prose(3, 40)), (2, 0, other), (2, 0, "short"), (0, 0, shared)])


def test_near_duplicates(spark):
    base = prose(1, 300, 5000).split()
    near = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(5, 250, 5)]
    texts = [" ".join(base), *near, " ".join(base[:150]) + " " + prose(4, 150, 5000), prose(5, 300, 5000), " ".join(base), "one", "one", None, "", ""]
    rows = near_texts.near_duplicates(documents(spark, texts)).collect()
    group = {r.doc_id: r.cluster_id for r in rows}
    n = len(near)
    assert all(group[i] == 0 for i in [*range(n + 1), n + 3])
    assert [group[i] for i in range(n + 1, n + 9) if i != n + 3] == [n + 1, n + 2, n + 4, n + 4, n + 6, n + 7, n + 8]
    assert all(r.kept == (r.doc_id == r.cluster_id) for r in rows)
    assert near_texts.near_duplicates(documents(spark, [])).count() == 0


def test_copies_that_resemble_only_their_original(spark):
    words = [f"w{i}" for i in range(504)]
    texts = [" ".join(f"{w}-{copy}" if i % 50 == 5 * copy + 2 else w for i, w in enumerate(words)) for copy in range(10)]
    texts.insert(5, " ".join(words))
    rows = near_texts.near_duplicates(documents(spark, texts)).collect()
    assert [r.cluster_id for r in rows] == [0] * 11


def test_common_text_weighs_alike_in_small_inputs(spark):
    factor = [near_texts.corpus_weights(documents(spark, ["a b c d e"] * n).select("text")).factor[0] for n in (100, 101)]
    assert factor[0] < 1 and factor[0] == pytest.approx(factor[1], abs=0.01)


def test_similarity_is_weighted_jaccard():
    weights = near_texts.Weights(pa.array([], pa.uint64()).to_numpy(), pa.array([], pa.int64()).to_numpy(), 0)
    a, b = "a b c d e f a b c d e", "a b c d e g"
    count = lambda t: collections.Counter(tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4))
    expected = sum((count(a) & count(b)).values()) / sum((count(a) | count(b)).values())
    assert near_texts.similarities(pa.array([a, None]), pa.array([b, None]), weights).tolist() == pytest.approx([expected, 0])


def test_blocks_join_groups():
    weights = near_texts.Weights(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)
    texts = pa.array([prose(1, 50), prose(2, 50), prose(1, 50), prose(1, 50)])
    assert near_texts.links_among(texts, np.array([0, 1, 2, 0]), weights, 0.8) == [(0, 2)]
    assert near_texts.links_among(texts, np.array([0, 1, 2, 3]), weights, 0.8, asking=1) == [(0, 2), (0, 3)]
    assert near_texts.links_among(texts, np.array([0, 1, 2, 3]), weights, 0.8, asking=3) == [(0, 3), (2, 3)]


def rules_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_rules(spark):
    texts = [*ODD, "a b c d e x a b c d e y\na b c d e\n\n \nq\nq", "the cat sat on the mat and it was a very good day", "### $$$ the && || of <a> b c d e f", prose(1, 500, 4)]
    rows = quality_rules.rate_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in rows] == [rules_by_hand(t) for t in texts]
    assert rows[len(ODD) + 1].kept and not rows[len(ODD) + 2].kept and not rows[0].kept


def test_line_model_separates_noise(spark):
    rng = random.Random(3)
    good = ["\n".join(prose(rng.random(), 20) + "." for _ in range(rng.randrange(1, 6))) for _ in range(80)]
    bad = ["\n".join("### " + prose(rng.random(), 8).replace(" ", " $$$ | ") for _ in range(rng.randrange(1, 6))) for _ in range(80)]
    model = line_quality.train(good[:50] + bad[:50], [1] * 50 + [0] * 50)
    rows = line_quality.score_documents(documents(spark, good[50:] + bad[50:] + ODD), model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows[:60]] == [1] * 30 + [0] * 30 and all(0 <= r.score <= 1 for r in rows)
    kept = line_quality.good_documents(documents(spark, good[50:] + bad[50:]), model)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert line_quality.score_documents(documents(spark, ["a"]), line_quality.train([], [])).first().score == 0.5


def test_marginals_equal_enumeration():
    import itertools

    rng = np.random.default_rng(1)
    evidence, link = rng.normal(size=4), rng.normal(size=(2, 2))
    mass = {y: np.exp(sum(e * k for e, k in zip(evidence, y)) + sum(link[a, b] for a, b in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=4)}
    expected = [sum(m for y, m in mass.items() if y[i]) / sum(mass.values()) for i in range(4)]
    good, pairs = line_quality.marginals(np.append(evidence, 0.0), link, np.array([0, 4, 5]))
    assert good.tolist() == pytest.approx([*expected, 0.5]) and pairs.sum() == pytest.approx(3)


def test_languages_held_out(spark):
    rng = random.Random(4)
    say = lambda parts: " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(30))
    parts = {"aa": ["tha", "ing", "ou", "er"], "bb": ["sch", "ung", "ei", "zu"], "cc": ["ção", "lh", "ão", "em"]}
    labels = list(parts) * 60
    model = language.train([say(parts[k]) for k in labels], labels)
    texts = [say(parts[k]) for k in labels[:30]] + [None, "", "123 !?", "日本"]
    rows = language.identify(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:33]] == labels[:30] + ["und"] * 3 and rows[33].lang_pred in parts
    assert language.identify(documents(spark, ["a"]), language.train([], [])).first().lang_pred == "und"
