"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed three- and four-byte
subwords; a linear softmax turns it into language scores. Both are trained by
stochastic gradient descent in numpy. Scores are calibrated with a temperature
on documents left out of the training, which also give the score below which a
prediction is better rejected. As the model is linear, embeddings and softmax
are multiplied out once, and scoring a text is a mean over table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occulake.llm.words import slices

BUCKETS, WIDTH = 1 << 15, 16
SUBWORDS = (3, 4)

#: Labelled documents per language to learn from, and passes over them.
SAMPLE_PER_LANGUAGE, PASSES = 600, 12
#: Share of known documents whose prediction may be rejected.
REJECTED = 0.005
UNKNOWN = "und"

#: Letters in lower case, other ASCII characters as one blank.
_FOLDED = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)] + [*range(128, 256)], np.uint32)
_LETTER = np.array([chr(b).isalpha() for b in range(128)] + [False] * 128)


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the subword that starts at each byte, one array per length."""
    folded, out = _FOLDED[data], []
    for size in SUBWORDS:
        code = np.zeros(max(0, len(data) - size + 1), np.uint32)
        for i in range(size):
            code = code << np.uint32(8) | folded[i:len(data) - size + 1 + i]
        out.append((code * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int32))
    return out


@dataclass
class LanguageModel:
    """languages, the score table (bucket by language), bias, temperature, and
    the score under which a prediction is rejected."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Uncalibrated scores of the texts of a slice."""
        total, count = np.zeros((len(bounds) - 1, len(self.languages))), np.zeros(len(bounds) - 1)
        for size, bucket in zip(SUBWORDS, subwords(data)):
            end = np.maximum(bounds[1:] - size + 1, bounds[:-1])  # none reaches into the next text
            full = np.flatnonzero(end > bounds[:-1])
            if len(full):
                edges = np.stack([bounds[:-1][full], end[full]], 1).ravel()
                rows = np.concatenate([self.table[bucket], np.zeros((1, len(self.languages)), np.float32)])
                total[full] += np.add.reduceat(rows, edges, axis=0, dtype=np.float64)[::2]
                count[full] += (end - bounds[:-1])[full]
        return total / np.maximum(count, 1)[:, None] + self.bias

    def scores(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return out / out.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], passes: int = PASSES, seed: int = 5) -> LanguageModel:
    """Fit in turn on every whole text and on a random piece of each, of any
    length, so that short texts are learned too."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    codes = [np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8) for t in texts]
    apart = rng.random(len(codes)) < 0.2
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, step = passes * len(codes), 0
    for turn in range(passes):
        for i in rng.permutation(len(codes)):
            step += 1
            if apart[i]:
                continue
            size = int(np.exp(rng.uniform(np.log(12), np.log(max(13, len(codes[i])))))) if turn % 2 else len(codes[i])
            at = rng.integers(0, max(1, len(codes[i]) - size + 1))
            bucket = np.concatenate(subwords(codes[i][at:at + size]))
            if not len(bucket):
                continue
            count = np.bincount(bucket)
            used = np.flatnonzero(count)
            share = (count[used] / len(bucket)).astype(np.float32)
            mean = share @ embedding[used]
            error = softmax(mean @ output + bias)
            error[target[i]] -= 1
            rate = 0.5 * (1 - step / (steps + 1))
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
            embedding[used] -= rate * 20 * np.outer(share, back)
    model = LanguageModel(languages, embedding @ output, bias)
    held = [i for i in np.flatnonzero(apart) if len(codes[i])]
    if held:
        logits = np.concatenate([model.logits(codes[i], np.array([0, len(codes[i])])) for i in held])
        loss = lambda t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(held)), target[held]], 1e-12)).mean()
        model.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))
        model.reject_below = float(np.quantile(model.scores(logits).max(axis=1), REJECTED))
    return model


def labelled_sample(documents: DataFrame, known: Column, id_column: str, text_column: str, language_column: str, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """At most ``per_language`` texts of each language, by the order of their
    hashed ids. Ids are chosen before any text is read."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "id"))
    chosen = (documents.where(known & F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"), F.xxhash64(id_column).alias("place"))
              .withColumn("rank", rank).where(F.col("rank") <= per_language).select("id", "lang"))
    texts = documents.where(known & F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = sorted(texts.join(F.broadcast(chosen), "id").select("id", "lang", "text").collect(), key=lambda r: (r["id"], r["lang"]))
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict each text's language from the whole text.

    One row per document: the id column, lang_pred, score (0 to 1) and accepted
    (whether the calibrated score is high enough to rely on). Null texts and
    texts without a letter are ``und`` with score 0 and not accepted, and so is
    everything when the model has seen no language.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, _, data, bounds in slices(batch.column(1)):
                seen = np.append(0, np.cumsum(_LETTER[data]))[bounds]
                lettered = np.diff(seen) > 0
                for i in np.flatnonzero(~lettered & (np.diff(bounds) > 0)):
                    lettered[i] = any(map(str.isalpha, data[bounds[i]:bounds[i + 1]].tobytes().decode("utf-8", "replace")))
                if not model.languages:
                    lettered[:] = False
                    names += [UNKNOWN] * len(lettered)
                    scores.append(np.zeros(len(lettered)))
                    continue
                found = model.scores(model.logits(data, bounds))
                names += [model.languages[k] if ok else UNKNOWN for k, ok in zip(found.argmax(axis=1).tolist(), lettered.tolist())]
                scores.append(np.where(lettered, found.max(axis=1), 0.0))
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array((score > 0) & (score >= model.reject_below))],
                                             names=["id", "lang_pred", "score", "accepted"])

    source = documents.select(id_column, text_column)
    return source.mapInArrow(predict, f"`{id_column}` {source.schema[0].dataType.simpleString()}, lang_pred string, score double, accepted boolean")
