"""Latest row per key.

One row per key is picked by a descending list of order columns, nulls
lowest. The pick is a ``max`` over a struct whose leading fields are the order
columns, so Spark aggregates partially on the map side before the shuffle and
a hot key never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row greatest in ``order`` (first column first).

    Nulls order lowest. Rows still tied after ``order`` are equal in every
    order column; the remaining columns break the tie so the result is fixed.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    rest = [c for c in payload if c not in order]
    pick = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c) for c in rest],
    )
    picked = df.groupBy(*keys).agg(F.max(pick).alias("_pick"))
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in order:
            out.append(F.col("_pick")[f"_o{list(order).index(c)}"].alias(c))
        else:
            out.append(F.col("_pick")[c].alias(c))
    return picked.select(*out)
