"""Token files that store each id in as few bits as the vocabulary needs.

A file is a row of frames. A frame holds whole documents: a header, their ids,
the end of each in tokens, the byte offset of every block, and the blocks. A
block packs 4096 token ids of ``bits`` bits each, so that 64 ids fill ``bits``
words of 64 bits and numpy can pack and unpack them column by column. The block
offsets let a reader unpack one document without the others.

The ``tokenizers`` library encodes the texts. It sees every distinct pre-token
once, as far as a worker's memory reaches, since tokens never cross pre-tokens.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.llm.pieces import PieceMemory, cut
from occulake.llm.words import binaries, ragged, slices
from occulake.operators.prefix import running_totals

#: Frame header: mark, bits of an id, documents, tokens and bytes of all blocks.
HEADER = struct.Struct("<4sIQQQ")
MARK, FRAME_END = b"TOKB", b"\n"

BLOCK_TOKENS, GROUP = 4096, 64

#: Bytes of text in a frame (a longer text has one to itself) and frames in a file.
FRAME_BYTES, FILE_FRAMES = 2 << 20, 32


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids in ``bits`` bits each, as 64-bit words; the last group is filled with zeros."""
    groups = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    groups.ravel()[:len(ids)] = ids
    words = np.zeros((len(groups), bits), np.uint64)
    for i in range(GROUP):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.ravel()


def unpack(words: np.ndarray, bits: int) -> np.ndarray:
    """All ids of packed words, those that fill the last group included."""
    words = words.reshape(-1, bits)
    groups = np.empty((len(words), GROUP), np.uint64)
    for i in range(GROUP):
        word, shift = divmod(i * bits, 64)
        groups[:, i] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            groups[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    return (groups & np.uint64((1 << bits) - 1)).astype(np.uint32).ravel()


def write_frame(documents: np.ndarray, ids: np.ndarray, ends: np.ndarray, bits: int) -> bytes:
    """A frame of documents whose ids end at ``ends``."""
    packed = pack(ids, bits)  # blocks hold whole groups, so they can be packed together
    offsets = np.arange(0, len(ids), BLOCK_TOKENS) // GROUP * bits * packed.itemsize
    head = HEADER.pack(MARK, bits, len(documents), len(ids), packed.nbytes)
    parts = (documents.astype("<i8"), ends.astype("<i8"), offsets.astype("<i8"), packed.astype("<u8"))
    return head + b"".join(part.tobytes() for part in parts)


class Frame:
    """One frame of a token file, read in place."""

    def __init__(self, data: memoryview, at: int = 0):
        mark, self.bits, documents, tokens, size = HEADER.unpack_from(data, at)
        if mark != MARK:
            raise ValueError(f"no frame starts at byte {at}")
        view = lambda n, at: np.frombuffer(data, "<i8", n, at)
        at += HEADER.size
        self.documents, self.ends = view(documents, at), view(documents, at + 8 * documents)
        at += 16 * documents
        self.offsets = view(-(-tokens // BLOCK_TOKENS), at)
        at += self.offsets.nbytes
        self.packed, self.end = data[at:at + size], at + size

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` to ``end``; only the blocks that hold them are unpacked."""
        if start == end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_TOKENS, (end - 1) // BLOCK_TOKENS + 1
        stop = self.offsets[last] if last < len(self.offsets) else len(self.packed)
        ids = unpack(np.frombuffer(self.packed[self.offsets[first]:stop], "<u8"), self.bits)
        return ids[start - first * BLOCK_TOKENS:end - first * BLOCK_TOKENS]

    def document(self, number: int) -> np.ndarray:
        """Ids of one document, by its number in the frame."""
        return self.tokens(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))


@lru_cache(maxsize=1)  # tasks of a worker share it: reading the file takes a while
def library_encoder(path: str) -> Callable[[list[bytes]], list[list[int]]]:
    """Encode pre-tokens by a tokenizer file; special tokens count as ordinary text.
    The tokenizer need not cut them again."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
    from tokenizers import Tokenizer, pre_tokenizers
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return lambda pieces: [e.ids for e in tokenizer.encode_batch_fast([p.decode("utf-8") for p in pieces], add_special_tokens=False)]


def write_packed(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``documents`` (doc_id, text) into token files in the folder ``path``.

    Documents are stored in ascending order of doc_id, over all files; equal
    ones in any order. ``end_id`` follows each; a null text is empty. Rows
    without a doc_id are left out, other columns ignored. The tokenizer must be
    a byte-level BPE that cuts texts by the usual pattern, and its file must be
    readable by every executor. Spark's own writer commits the files.
    """
    with open(tokenizer_path, encoding="utf-8") as lines:
        content = json.load(lines)
    size = max([*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"]), end_id]) + 1
    bits = max(1, (size - 1).bit_length())

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, memory = library_encoder(tokenizer_path), PieceMemory.of_process(tokenizer_path)
        for batch in batches:
            names = batch.column(0).to_numpy()
            for row, end, data, bounds in slices(batch.column(1), FRAME_BYTES):
                start, stop, hashes, first = cut(data, bounds)
                found, count = memory.look_up(data, start, stop, hashes, encode)
                ends = np.append(0, np.cumsum(count))[first]
                size = np.diff(ends)
                ids = np.full(len(found) + len(size), end_id, np.uint32)
                ids[ragged(ends[:-1] + np.arange(len(size)), size)] = found
                frame = write_frame(names[row:end], ids, ends[1:] + np.arange(1, len(size) + 1), bits)
                yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").orderBy("doc_id")
     .mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", FRAME_END.decode()).option("maxRecordsPerFile", FILE_FRAMES).text(path))


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files in a folder: doc_id, token_file, frame
    (its first byte), number (in the frame) and token_ids (little-endian
    unsigned 32-bit integers)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                data, at = memoryview(content.as_buffer()), 0
                while at < len(data):
                    frame = Frame(data, at)
                    n = len(frame.documents)
                    ids = frame.tokens(0, int(frame.ends[-1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(frame.documents), pa.array([name.as_py()] * n), pa.array(np.full(n, at)), pa.array(np.arange(n)),
                         binaries(ids.astype("<u4").view(np.uint8), 4 * np.append(0, frame.ends))], names=["doc_id", "token_file", "frame", "number", "token_ids"])
                    at = frame.end + len(FRAME_END)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(documents, "doc_id long, token_file string, frame long, number long, token_ids binary"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's tokens start in the order of the files: doc_id,
    start, n_tokens (with the end id) and ids_crc32."""
    found = read_packed(spark, path).select(
        "doc_id", "token_file", "frame", "number", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
    order = [F.col(c) for c in ("doc_id", "token_file", "frame", "number")]
    return running_totals(found, order, {"upto": F.col("n_tokens")}).select("doc_id", (F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
