"""Fill-in-the-middle transformation of whole documents.

A chosen document is cut at two token boundaries and its parts are put in
another order, each after a mark, so that a model learns to write the middle
from what surrounds it. Boundaries are found through a learned rank index:
straight segments predict the offset of every boundary from its rank, within an
error that is stored per rank in a byte, which corrects the prediction exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occulake.llm.words import ragged, slices, word_bounds

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Largest distance of a boundary from its segment, and ranks tried at first.
SEGMENT_ERROR, SEGMENT_RANKS = 120, 2048


@dataclass
class RankIndex:
    """Offsets by rank: segments (first rank, its offset, slope) and residuals."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, error: int = SEGMENT_ERROR) -> RankIndex:
        """Fit rising offsets: each segment runs as far as one slope can pass
        all of its offsets within ``error``."""
        first, slope, at, span = [], [], 0, SEGMENT_RANKS
        while at < len(offsets):
            rise = offsets[at + 1:at + 1 + span] - offsets[at]
            ranks = np.arange(1, len(rise) + 1)
            low = np.maximum.accumulate((rise - error) / ranks)
            high = np.minimum.accumulate((rise + error) / ranks)
            crossed = np.flatnonzero(low > high)
            if not len(crossed) and at + 1 + len(rise) < len(offsets):
                span *= 4
                continue
            size = int(crossed[0]) if len(crossed) else len(rise)
            first.append(at)
            slope.append((low[size - 1] + high[size - 1]) / 2 if size else 0.0)
            at, span = at + size + 1, max(SEGMENT_RANKS, 2 * size)
        first = np.array(first, np.int64)
        index = cls(first, offsets[first], np.array(slope), np.zeros(len(offsets), np.int8))
        index.residual = (offsets - index.find(np.arange(len(offsets)))).astype(np.int8)
        return index

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """Exact offsets of the given ranks."""
        segment = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[segment] + np.rint((ranks - self.first[segment]) * self.slope[segment]).astype(np.int64) + self.residual[ranks]


def token_boundaries(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the start of every text and the end of each of its
    tokens, in one row, and the rank of every text's start (and of the end).

    A token is a word with the white space before it; white space that ends a
    text is a token too.
    """
    _, ends = word_bounds(data, bounds)
    first = np.searchsorted(ends, bounds[:-1], "right")
    count = np.searchsorted(ends, bounds[1:], "right") - first
    last = np.where(count > 0, ends[np.maximum(first + count - 1, 0)] if len(ends) else 0, bounds[:-1])
    trailing = last < bounds[1:]
    start = np.append(0, np.cumsum(count + trailing + 1))
    found = np.empty(start[-1], np.int64)
    found[start[:-1]] = bounds[:-1]
    found[ragged(start[:-1] + 1, count)] = ends[ragged(first, count)]
    found[start[1:][trailing] - 1] = bounds[1:][trailing]
    return found, start


def cut_texts(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens n of every text, and the code points before its two cuts, which lie
    after ``one`` and ``other`` tokens modulo n + 1, the earlier first."""
    out = np.zeros((3, len(texts)), np.int64)
    for row, end, data, bounds in slices(texts):
        offsets, start = token_boundaries(data, bounds)
        n = np.diff(start) - 1
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        index = RankIndex.fit(chars[offsets])
        cuts = np.sort([one[row:end] % (n + 1), other[row:end] % (n + 1)], axis=0)
        out[:, row:end] = n, *(index.find(start[:-1] + cuts) - chars[bounds[:-1]])
    return tuple(out)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(c) for c in cut_texts(text, one.to_numpy(), other.to_numpy())], names=["n", "first", "second"])


def fill_in_middle(documents: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42) -> DataFrame:
    """Transform ``percent`` of the ``documents`` (doc_id, text).

    One row per document: doc_id, n (tokens), form, prefix_chars and
    middle_chars (code points; null if plain) and output. Forms: psm (prefix,
    suffix, middle), spm (suffix, prefix, middle; ``suffix_first_percent`` of
    the transformed) and plain. Empty and null texts, and those that hold a
    mark, stay plain. The seed and doc_id alone decide, so repeated rows and
    reruns give equal results; a null doc_id counts as empty text. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.when((text == "") | marked | (draw(2) % 100 >= percent), "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        _cuts("text", draw(0), draw(1)).alias("cut"))
    first, second, plain = F.col("cut.first"), F.col("cut.second"), F.col("form") == "plain"
    part = lambda start, size: F.substr(text, (start + 1).cast("int"), size.cast("int"))
    prefix, middle, suffix = part(F.lit(0), first), part(first, second - first), part(second, F.length("text") - second)
    output = (F.when(plain, text).when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return rows.select("doc_id", F.col("cut.n").alias("n"), "form", F.when(~plain, first).alias("prefix_chars"), F.when(~plain, second - first).alias("middle_chars"), output.alias("output"))


def restored(form: str | Column = "form", output: str | Column = "output") -> Column:
    """The text from which an output was made. A transformed text holds no mark,
    so the first of each is the one that was put in."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    after = lambda text, mark: F.substr(text, F.locate(mark, text) + len(mark))
    before = lambda text, mark: F.substr(text, F.lit(1), F.locate(mark, text) - 1)
    psm = F.concat(before(after(output, PREFIX), SUFFIX), after(output, MIDDLE), before(after(output, SUFFIX), MIDDLE))
    spm = F.concat(before(after(output, PREFIX), MIDDLE), after(output, MIDDLE), before(after(output, SUFFIX), PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
