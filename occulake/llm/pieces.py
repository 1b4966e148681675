"""Pre-tokens of byte-level tokenizers, and a bounded memory of their ids.

Texts are cut into pre-tokens by character class for a whole slice at once.
Tokens never cross these cuts, so an encoder has to see each distinct pre-token
only once; its ids are then looked up for every place where it occurs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np

from occulake.llm.words import hash_bytes, ragged

#: How texts are cut before merging; `pretoken_starts` finds the same cuts.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

OTHER, LETTER, NUMBER, BLANK = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = (*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

#: Bytes that a worker spends on the ids of pre-tokens before it starts anew.
MEMORY_BYTES = 24 << 20


@cache
def char_kinds() -> np.ndarray:
    """The class of every code point."""
    kind = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kind[code] = LETTER if major == "L" else NUMBER
    kind[list(WHITE_SPACE)] = BLANK
    return kind


def pretoken_starts(chars: np.ndarray, kind: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions at which pre-tokens of a slice begin.

    chars: code points; kind: their classes; bounds: the texts in them.
    """
    n = len(chars)
    if not n:
        return np.zeros(0, np.int64)
    opens = np.zeros(n + 1, bool)
    opens[bounds] = True
    new = opens[:n].copy()
    new[1:] |= kind[1:] != kind[:-1]
    blank = kind == BLANK
    # The last blank before other characters is cut off from those before it;
    # a plain space then belongs to what follows.
    last_blank = np.flatnonzero(blank[:-1] & ~blank[1:] & ~opens[1:n])
    run_starts = new.copy()
    new[last_blank] = True
    new[last_blank[chars[last_blank] == 0x20] + 1] = False
    # An apostrophe that opens a pre-token takes an English ending with it.
    mark = np.flatnonzero((chars == 0x27) & new & run_starts)
    text_end = bounds[np.searchsorted(bounds, mark, "right")]
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        fits = mark + len(ending) < text_end
        at, left = mark[fits], mark[~fits]
        same = np.ones(len(at), bool)
        for i, letter in enumerate(ending, 1):
            same &= chars[at + i] == ord(letter)
        hit = at[same]
        for i in range(1, len(ending) + 1):
            new[hit + i] = False
        after = hit + len(ending) + 1
        new[after[after < n]] = True
        mark = np.sort(np.concatenate([at[~same], left]))
        text_end = bounds[np.searchsorted(bounds, mark, "right")]
    return np.flatnonzero(new)


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every pre-token of a slice, and the first one of
    each text (with their number as last entry)."""
    chars = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    texts = np.searchsorted(at, bounds)
    first = pretoken_starts(chars, char_kinds()[chars], texts)
    start, end = at[first], at[np.append(first[1:], len(chars))[:len(first)]]
    return start, end, hash_bytes(data, start, end), np.searchsorted(first, texts)


class PieceMemory:
    """Ids of pre-tokens by hash, in sorted arrays of bounded size."""

    _kept: dict[str, PieceMemory] = {}

    def __init__(self, limit: int = MEMORY_BYTES):
        self.limit = limit
        self.forget()

    @classmethod
    def of_process(cls, vocabulary: str) -> PieceMemory:
        """What earlier tasks of this worker process have learned about a
        vocabulary. Only one vocabulary's memory is kept."""
        if vocabulary not in cls._kept:
            cls._kept.clear()
            cls._kept[vocabulary] = cls()
        return cls._kept[vocabulary]

    def forget(self) -> None:
        self.keys, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _add(self, keys: np.ndarray, count: np.ndarray, ids: np.ndarray) -> None:
        at = np.searchsorted(self.keys, keys)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, ids])

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray,
                encode: Callable[[list[bytes]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the given pre-tokens, and how many each has. ``encode`` is
        called with those that are new."""
        distinct, back = np.unique(hashes, return_inverse=True)
        sample = np.empty(len(distinct), np.int64)
        sample[back] = np.arange(len(back))  # one place of each
        if 20 * len(self.keys) + 4 * len(self.ids) > self.limit:
            self.forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            found = encode([data[a:b].tobytes() for a, b in zip(start[sample[new]].tolist(), end[sample[new]].tolist())])
            count = np.fromiter(map(len, found), np.int32, len(found))
            self._add(distinct[new], count, np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum())))
            at = np.searchsorted(self.keys, distinct)
        begin, count = self.begin[at][back], self.count[at][back].astype(np.int64)
        return self.ids[ragged(begin, count)], count
