"""Document lengths in flat token files that carry no index.

Such a file is one long row of token ids with an end-of-document id after each
document. Blocks are searched for that id at once; a document that spans blocks
gets its length from a prefix scan over the blocks of its file, which adds what
earlier blocks have left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def scan_block(tokens: np.ndarray, separator: int) -> np.ndarray:
    """Positions of the separator in a block."""
    return np.flatnonzero(tokens == separator)


def count_tokens(spark: SparkSession, path: str, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files in the folder ``path``.

    token_file, document (its number in the file, from 0), first_token (offset
    in tokens), n_tokens (without the separator) and ended (false for tokens
    after the last separator). Ids are little-endian unsigned numbers of
    ``token_bytes`` bytes. Two separators in a row hold a document without
    tokens; an empty file holds none. Files are read whole, one per task, and
    must stay below Spark's 2 GB per value.
    """
    kind = np.dtype(f"<u{token_bytes}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                if content.as_buffer().size % token_bytes:
                    raise ValueError(f"{name} does not hold whole tokens")
                tokens = np.frombuffer(content.as_buffer(), kind)
                starts = range(0, len(tokens), block_tokens)
                ends = [scan_block(tokens[at:at + block_tokens], separator) for at in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(ends), pa.string()), pa.array(starts, pa.int64()), pa.array([min(block_tokens, len(tokens) - at) for at in starts], pa.int64()),
                     pa.array(ends, pa.list_(pa.int64()))], names=["token_file", "at", "size", "ends"])

    blocks = spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(scan, "token_file string, at long, size long, ends array<long>")
    order = Window.partitionBy("token_file").orderBy("at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # The last separator before a block is the running maximum over earlier blocks.
    last = F.when(F.size("ends") > 0, F.col("at") + F.element_at("ends", -1))
    blocks = blocks.select(
        "token_file", "at", "size", "ends",
        F.coalesce(F.max(last).over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        F.lead("at").over(order).isNull().alias("final"))
    stop = F.col("at") + F.col("size")
    open_end = F.col("final") & (F.greatest("previous", F.coalesce(last, F.lit(-1))) + 1 < stop)
    ends = F.when(open_end, F.concat("ends", F.array("size"))).otherwise(F.col("ends"))
    found = blocks.select("token_file", "at", "previous", "earlier", open_end.alias("open_end"), F.size("ends").alias("n"), ends.alias("ends"))
    found = found.select("token_file", "at", "previous", "earlier", "open_end", "n", "ends", F.posexplode("ends").alias("number", "end"))
    first = F.when(F.col("number") > 0, F.col("at") + F.get("ends", F.col("number") - 1)).otherwise(F.col("previous")) + 1
    return found.select("token_file", (F.col("earlier") + F.col("number")).alias("document"), first.alias("first_token"),
                        (F.col("at") + F.col("end") - first).alias("n_tokens"), (~(F.col("open_end") & (F.col("number") == F.col("n")))).alias("ended"))
