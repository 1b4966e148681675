"""Byte-level BPE: texts to token ids and back, with a two-tier lookup.

Most pre-tokens of a text are vocabulary entries themselves: a minimal perfect hash over
the vocabulary resolves them with one array read and one comparison. The rest
are merged by rank with a heap over a linked list of their bytes, once per
distinct pre-token, as far as a worker's memory of bounded size reaches.

The rank file has one base64 token and its rank per line. Special tokens are
ordinary text. A null text has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from occulake.llm.pieces import PieceMemory, cut
from occulake.llm.words import binaries, hash_bytes, mix, ragged, slices

#: Above every rank: a pair that makes no token.
NO_RANK = 1 << 31

#: Bytes encoded at once: more find more repeated pre-tokens.
SLICE_BYTES = 2 << 20

#: Token pairs whose rank a task remembers before it starts anew.
REMEMBERED_PAIRS = 100_000


@lru_cache(maxsize=1)
def read_vocabulary(path: str) -> tuple[list[bytes], PerfectHash]:
    """Tokens by rank and the hash over them; the hash takes seconds to build."""
    tokens = read_ranks(path)
    return tokens, vocabulary_hash(tokens)


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a rank file that the driver can open."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Minimal perfect hash: as many slots as keys, found by hash and displace."""

    def __init__(self, hashes: np.ndarray):
        n = self.size = len(hashes)
        self.buckets = n // 4 + 1
        self.shift = np.zeros(self.buckets, np.int64)
        self.slot = np.full(n, -1, np.int64)
        order = np.argsort(hashes % np.uint64(self.buckets), kind="stable")
        groups = np.split(order, np.cumsum(np.bincount((hashes % np.uint64(self.buckets)).astype(np.int64), minlength=self.buckets))[:-1])
        tries = np.arange(1, 513)[:, None]
        for b in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            keys = groups[b]
            if len(keys) < 2:
                break
            base, fits = 0, np.zeros(0, int)
            while not len(fits):
                slots = self._place(hashes[keys], tries + base)
                apart = (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                fits = np.flatnonzero(apart & (self.slot[slots] < 0).all(axis=1))
                base += len(tries)
            self.shift[b] = tries[fits[0], 0] + base - len(tries)
            self.slot[slots[fits[0]]] = keys
        free = iter(np.flatnonzero(self.slot < 0).tolist())
        for b in np.flatnonzero([len(g) == 1 for g in groups]).tolist():
            at = next(free)  # a bucket of one key names its slot
            self.shift[b], self.slot[at] = -at - 1, groups[b][0]
        self.hash = hashes[self.slot]

    def _place(self, hashes: np.ndarray, shift) -> np.ndarray:
        return (mix(hashes + np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Key numbers; -1 for what is no key."""
        shift = self.shift[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        at = np.where(shift < 0, -shift - 1, self._place(hashes, shift))
        return np.where(self.hash[at] == hashes, self.slot[at], -1)


def vocabulary_hash(tokens: list[bytes]) -> PerfectHash:
    end = np.cumsum([len(t) for t in tokens])
    return PerfectHash(hash_bytes(np.frombuffer(b"".join(tokens), np.uint8), np.append(0, end[:-1]), end))


class PairRanks(dict):
    """Rank of the token that two tokens make together, looked up once a pair."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.rank = tokens, {t: i for i, t in enumerate(tokens)}

    def __missing__(self, pair: tuple[int, int]) -> int:
        found = self[pair] = self.rank.get(self.tokens[pair[0]] + self.tokens[pair[1]], NO_RANK)
        return found


class ByteBpe:
    """Encoder for one vocabulary and the perfect hash over it."""

    def __init__(self, tokens: list[bytes], perfect: PerfectHash, memory: PieceMemory | None = None):
        self.perfect = perfect
        self.memory = memory or PieceMemory()
        self.pair = PairRanks(tokens)
        self.byte = [self.pair.rank[bytes([b])] for b in range(256)]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token: lowest rank first, leftmost of equals."""
        pair, last = self.pair, len(piece) - 1
        ids = [self.byte[b] for b in piece]
        after, before = list(range(1, last + 2)), list(range(-1, last))
        #: The rank that each token would get with the one after it.
        rank = [pair[i, j] for i, j in zip(ids, ids[1:])]
        rank.append(NO_RANK)
        heap = [r << 32 | i for i, r in enumerate(rank) if r < NO_RANK]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i, found = top & 0xFFFFFFFF, top >> 32
            if rank[i] != found:
                continue  # one side has been merged meanwhile
            j = after[i]
            ids[i], ids[j], rank[j] = found, -1, -1
            k = after[i] = after[j]
            if k <= last:
                before[k] = i
                r = rank[i] = pair[found, ids[k]]
                if r < NO_RANK:
                    heappush(heap, r << 32 | i)
            else:
                rank[i] = NO_RANK
            h = before[i]
            if h >= 0:
                r = rank[h] = pair[ids[h], found]
                if r < NO_RANK:
                    heappush(heap, r << 32 | h)
        return [i for i in ids if i >= 0]

    def _merge_all(self, pieces: list[bytes]) -> list[list[int]]:
        if len(self.pair) > REMEMBERED_PAIRS:
            self.pair.clear()
        return [self.merge(piece) for piece in pieces]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and their bounds."""
        start, end, hashes, first = cut(data, bounds)
        found = self.perfect.find(hashes)
        count = np.ones(len(found), np.int64)
        missed, hit = np.flatnonzero(found < 0), found >= 0
        rest, count[missed] = self.memory.look_up(data, start[missed], end[missed], hashes[missed], self._merge_all)
        to = np.append(0, np.cumsum(count))
        ids = np.empty(to[-1], np.uint32)
        ids[to[:-1][hit]] = found[hit]
        ids[ragged(to[missed], count[missed])] = rest
        return ids, to[first]


def encode_documents(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", token_bytes: int = 4) -> DataFrame:
    """Token ids of every text.

    One row per document: the id column and token_ids, the ids as little-endian
    unsigned integers of ``token_bytes`` bytes (``numpy.frombuffer(token_ids,
    "<u4")`` for 4). Null and empty texts have no tokens; repeated rows give
    repeated results; other columns are left out.
    """
    tokens, perfect = read_vocabulary(ranks_path)
    if len(tokens) > 1 << 8 * token_bytes:
        raise ValueError(f"{len(tokens)} token ids do not fit into {token_bytes} bytes")
    name = hashlib.sha256(b"\n".join(map(base64.b64encode, tokens))).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(tokens, perfect, PieceMemory.of_process(name))
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(1), SLICE_BYTES):
                ids, cuts = coder.encode(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], binaries(ids.astype(f"<u{token_bytes}").view(np.uint8), token_bytes * cuts)], names=["id", "token_ids"])

    source = documents.select(id_column, text_column)
    return source.mapInArrow(encode, f"`{id_column}` {source.schema[0].dataType.simpleString()}, token_ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that token_ids stand for, to encoded documents."""
    tokens = read_ranks(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = np.array([len(t) for t in tokens], np.int64)
        start, data = np.cumsum(length) - length, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for row, end, raw, bounds in slices(batch.column(1), SLICE_BYTES):
                ids = raw.view("<u4")
                size = length[ids]
                yield pa.RecordBatch.from_arrays(
                    [*(c[row:end] for c in batch.columns), binaries(data[ragged(start[ids], size)], np.append(0, np.cumsum(size))[bounds // 4])], names=["id", "token_ids", "decoded"])

    kind = encoded.schema[0]
    return encoded.mapInArrow(decode, f"`{kind.name}` {kind.dataType.simpleString()}, token_ids binary, decoded binary")
