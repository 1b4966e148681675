"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its evidence is how it is written (length, kinds of
characters, repeated words, whether an earlier line says the same) and how its
neighbours are; the chain adds that neighbouring lines tend to agree. The
marginal probability of "good", from the forward-backward recursion, is
averaged over lines by their length into one document score, which is
calibrated on the training documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occulake.llm.words import find_words, hash_bytes, slices

#: Labelled documents to learn from, and steps of the fit.
SAMPLE, STEPS = 4000, 300

_LOWER, _UPPER, _DIGIT, _SYMBOL, _STOP, _OTHER, _BLANK = range(7)
_KIND = np.array([
    _BLANK if b <= 32 else _DIGIT if chr(b).isdigit() and b < 128 else _UPPER if chr(b).isupper() and b < 128 else
    _LOWER if b >= 128 or chr(b).isalpha() else _SYMBOL if chr(b) in "#*$%&|<>" else _STOP if chr(b) in ".,;:?'\"()-" else _OTHER
    for b in range(256)], np.int64)
FEATURES = 10


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, length in bytes, first line of each text) of a slice's lines.

    Every text has at least one line; the last entry of the third array is the
    number of lines.
    """
    cuts = np.flatnonzero(data == 10) + 1
    text_of_cut = np.searchsorted(bounds, cuts - 1, "right") - 1
    start = np.concatenate([bounds[:-1], cuts])
    text = np.concatenate([np.arange(len(bounds) - 1), text_of_cut])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    first = np.searchsorted(text, np.arange(len(bounds)))
    end = np.append(start[1:], len(data))
    n, length = len(start), end - start

    line_of_byte = np.repeat(np.arange(n), length)
    kinds = np.bincount(line_of_byte * 7 + _KIND[data], minlength=7 * n).reshape(n, 7)
    words = find_words(data, bounds)
    line = line_of_byte[words.start] if len(words.start) else np.zeros(0, np.int64)
    n_words = np.bincount(line, minlength=n)
    again = (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])
    order = np.lexsort((words.hash, line))
    fresh = np.r_[True, (words.hash[order][1:] != words.hash[order][:-1]) | (line[order][1:] != line[order][:-1])][:len(order)]
    distinct = np.bincount(line[order][fresh], minlength=n)
    same = hash_bytes(data, start, end - ((length > 0) & (data[end - 1] == 10)) if len(data) else end)
    order = np.lexsort((np.arange(n), same, text))
    repeated = np.zeros(n, bool)
    repeated[order[1:]] = (same[order][1:] == same[order][:-1]) & (text[order][1:] == text[order][:-1])
    repeated &= n_words > 0

    solid, w = np.maximum(kinds[:, :_BLANK].sum(axis=1), 1), np.maximum(n_words, 1)
    out = np.stack([
        np.log1p(length), np.minimum(solid / w, 30) / 10, kinds[:, _UPPER] / solid, kinds[:, _DIGIT] / solid,
        np.minimum(kinds[:, _SYMBOL] / w, 2), kinds[:, _STOP] / solid, np.minimum(kinds[:, _OTHER] / w, 2),
        np.bincount(line[1:][again], minlength=n) / w, 1 - distinct / w, repeated], 1).astype(np.float64)
    return out, length, first


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A line's features, those of the lines before and after it, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([features, before, after, np.ones((len(features), 1))], 1)


def marginals(evidence: np.ndarray, link: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" per line, and the expected number of each pair of
    neighbouring labels, by forward and backward passes over all texts at once.

    evidence: log odds of "good" per line; link: 2 x 2 log weights of neighbours.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    own = np.stack([1 / (1 + np.exp(np.clip(evidence, -30, 30))), 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))], 1)
    step = np.exp(link)
    forward, backward = own.copy(), np.ones_like(own)
    active = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right") if len(size) else []
    for t, k in enumerate(active[1:], 1):
        at = begin[:k] + t
        new = own[at] * (forward[at - 1] @ step)
        forward[at] = new / new.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = begin[:active[t]] + t
        new = (backward[at] * own[at]) @ step.T
        backward[at - 1] = new / new.sum(axis=1, keepdims=True)
    both = forward * backward
    later = np.ones(len(evidence), bool)
    later[first[:-1]] = False
    later = np.flatnonzero(later)
    pair = forward[later - 1][:, :, None] * step * (own[later] * backward[later])[:, None, :]
    return both[:, 1] / both.sum(axis=1), (pair / np.maximum(pair.sum(axis=(1, 2), keepdims=True), 1e-300)).sum(axis=0)


@dataclass
class LineModel:
    centre: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    link: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def share_good(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length-weighted share of good lines per text, and each line's marginal."""
        good, _ = marginals(with_neighbours((features - self.centre) / self.scale, first) @ self.weight, self.link, first)
        mass = length + 1.0
        return np.add.reduceat(good * mass, first[:-1]) / np.add.reduceat(mass, first[:-1]), good

    def score(self, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return 1 / (1 + np.exp(-(self.slope * np.log(share / (1 - share)) + self.offset)))


def _ascend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Follow a gradient with Adam's step sizes."""
    at, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for i in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at = at + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return at


def train(texts: list[str | None], good: list[int], steps: int = STEPS) -> LineModel:
    """Fit the field with every line bearing its document's label.

    Both labels count alike in total. With one label only, or none, the model
    knows nothing and scores every text 0.5.
    """
    parts = [line_features(data, bounds) for _, _, data, bounds in slices(pa.array(texts, pa.string()))]
    wide = 3 * FEATURES + 1
    if len(set(good)) < 2:
        return LineModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(wide), np.zeros((2, 2)), 0.0)
    features, length = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    first = np.append(0, np.cumsum(np.concatenate([np.diff(p[2]) for p in parts])))
    label = np.array(good, np.float64)
    share = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    model = LineModel(features.mean(axis=0), features.std(axis=0) + 1e-3, np.zeros(wide), np.zeros((2, 2)))
    inputs, size = with_neighbours((features - model.centre) / model.scale, first), np.diff(first)
    line_label, line_share = np.repeat(label, size), np.repeat(share / size, size)
    seen = np.zeros((2, 2))
    for k in (0, 1):
        seen[k, k] = (size - 1)[label == k].sum()
    pairs = max(seen.sum(), 1)

    def gradient(at: np.ndarray) -> np.ndarray:
        probability, expected = marginals(inputs @ at[:wide], at[wide:].reshape(2, 2), first)
        unary = ((line_label - probability) * line_share) @ inputs / len(label)
        return np.concatenate([unary, ((seen - expected) / pairs).ravel()]) - 1e-3 * at

    fitted = _ascend(gradient, wide + 4, steps, 0.05)
    model.weight, model.link = fitted[:wide], fitted[wide:].reshape(2, 2)
    found = np.clip(model.share_good(features, length, first)[0], 1e-6, 1 - 1e-6)
    odds = np.log(found / (1 - found))
    fit = lambda at: np.array([((label - 1 / (1 + np.exp(-(at[0] * odds + at[1])))) * x).mean() for x in (odds, 1.0)]) - 1e-4 * at
    model.slope, model.offset = map(float, _ascend(fit, 2, 2000, 0.02))
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, known: Column, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "quality", size: int = SAMPLE) -> tuple[list[str | None], list[int]]:
    """At most ``size`` labelled texts, by the order of their hashed ids; only
    the chosen ids are sent to the documents."""
    chosen = (labels.where(known & F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(size))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = sorted(texts.join(F.broadcast(chosen), "id").select("id", "good", "text").collect(), key=lambda r: (r["id"], r["text"] or ""))
    return [r["text"] for r in rows], [r["good"] for r in rows]


def score_texts(texts: pa.Array, model: LineModel) -> tuple[np.ndarray, np.ndarray]:
    """Score and number of bad lines of every text of an Arrow column."""
    scores, bad = [np.zeros(0)], [np.zeros(0, np.int64)]
    for _, _, data, bounds in slices(texts):
        features, length, first = line_features(data, bounds)
        share, good = model.share_good(features, length, first)
        scores.append(model.score(share))
        bad.append(np.add.reduceat((good < 0.5).astype(np.int64), first[:-1]))
    return np.concatenate(scores), np.concatenate(bad)


def score_documents(documents: DataFrame, model: LineModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text.

    One row per document: the id column, score (0 to 1, higher is better),
    predicted (1 from 0.5 on, else 0) and bad_lines (lines more likely bad than
    good). Null and empty texts are scored as one empty line.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bad = score_texts(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32)), pa.array(bad)],
                                             names=["id", "score", "predicted", "bad_lines"])

    source = documents.select(id_column, text_column)
    return source.mapInArrow(score, f"`{id_column}` {source.schema[0].dataType.simpleString()}, score double, predicted int, bad_lines long")


def good_documents(documents: DataFrame, model: LineModel, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text scores 0.5 or more, in one pass."""
    at = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(at), model)[0] >= 0.5))

    return documents.mapInArrow(keep, documents.schema)
