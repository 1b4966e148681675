"""Mix sources to target weights under a token budget.

The corpus is a tree, by default domain, language and source. The budget runs
down the tree by weight. A branch that has too little text takes what it has,
and its shortage goes to its siblings first and to other branches only when
they are exhausted too. Each leaf then reads its documents in seeded epochs: as
many whole ones as its budget allows, and of one more the first documents, up
to the tokens left.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occulake.llm.staging import written

LEVELS = ("domain", "lang", "source")

#: A branch's weight is its tokens to this power unless weights are given:
#: below 1, small branches get more than their share.
DAMPING = 0.7

#: Places are first summed in ranges, by this many leading bits.
_RANGE_BITS = 12


def words(text: Column) -> Column:
    """Tokens of a text, counted as words between white space."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def length_domain(tokens: Column) -> Column:
    """Domain of documents in tables that name none: notes, articles or long reads."""
    return F.when(tokens < 100, "note").when(tokens < 1000, "article").otherwise("long read")


def share_out(branches: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` over its branches by ``weight``, as (node, given).

    What exceeds a branch's ``room`` goes to its siblings: in the order of room per
    weight, branches are full until one has more room than its share of the rest.
    """
    siblings = Window.partitionBy("parent")
    line = siblings.orderBy(F.col("ratio").asc_nulls_last(), "node")
    before = F.coalesce(F.sum("room").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(F.col("weight") > 0, (F.col("budget") - before) / F.nullif(rest, F.lit(0.0)))
    return (branches.withColumn("ratio", F.when(F.col("weight") > 0, F.col("room") / F.nullif("weight", F.lit(0.0))))
            .withColumn("level", level).withColumn("level", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(siblings))
            .select("node", F.when(F.col("weight") > 0, F.least("room", F.col("level") * F.col("weight"))).otherwise(0.0).alias("given")))


def leaf_budgets(leaves: DataFrame, depth: int, budget: float, epochs: float, weights: Mapping[tuple, float] | None = None) -> DataFrame:
    """Tokens for each leaf (path array<string>, tokens) of a tree, level by level, as (path, given)."""
    own = leaves.sparkSession.createDataFrame([(list(path), float(w)) for path, w in (weights or {}).items()], "node array<string>, own double")
    given = leaves.agg(F.sum("tokens").alias("n")).select(
        F.array().cast("array<string>").alias("parent"), F.least(F.lit(float(budget)), F.coalesce(F.col("n") * float(epochs), F.lit(0.0))).alias("budget"))
    for level in range(1, depth + 1):
        branches = (leaves.groupBy(F.slice("path", 1, level).alias("node")).agg(F.sum("tokens").alias("tokens")).join(own, "node", "left")
                    .select("node", F.slice("node", 1, level - 1).alias("parent"), (F.col("tokens") * float(epochs)).alias("room"),
                            F.coalesce("own", F.pow("tokens", F.lit(DAMPING))).alias("weight")))
        given = share_out(branches.join(given, "parent")).toDF("parent", "budget")
    return given.toDF("path", "given")


def mix_sources(documents: DataFrame, budget: float | None = None, budget_share: float = 1.0, epochs: int = 4,
                weights: Mapping[tuple, float] | None = None, seed: int = 1, levels: Sequence[str] = LEVELS,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Choose how often each document is read.

    budget: tokens in total (default: ``budget_share`` of the corpus); epochs:
    how often a document may be read at most; weights: by path in the tree,
    siblings relative to each other (0 leaves a branch out; without an entry, or
    without weights, tokens to the power ``DAMPING``). One row per document: the
    id column, the levels, n_tokens and copies (0: left out). Missing levels
    are one branch, except domain, which then follows from the text's length.
    Nulls make a branch of their own. Documents without words are read in every
    whole epoch and cost nothing. Repeated ids are chosen together.
    """
    texts = documents.select(F.col(id_column).alias("_id"), words(F.col(text_column)).alias("_tokens"),
                             *[F.col(c).cast("string").alias(c) for c in levels if c in documents.columns])
    absent = {c: length_domain(F.col("_tokens")) if c == "domain" else F.lit(None).cast("string") for c in levels if c not in documents.columns}
    sized = written(texts.withColumns(absent).select("_id", "_tokens", *levels), "document-sizes")

    leaves = written(sized.groupBy(F.array(*levels).alias("path")).agg(F.sum("_tokens").alias("tokens")), "leaves")
    budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0) if budget is None else budget
    whole = F.when(F.col("tokens") > 0, F.least(F.lit(epochs), F.floor((F.col("given") + 1e-6) / F.nullif("tokens", F.lit(0))))).otherwise(int(budget > 0)).cast("long")
    plan = written(leaves.join(leaf_budgets(leaves, len(levels), budget, epochs, weights), "path").withColumn("whole", whole)
                   .select("path", F.monotonically_increasing_id().alias("leaf"), "whole",
                           (F.floor(F.col("given") + 1e-6) - F.col("whole") * F.col("tokens")).alias("rest")), "leaf-plan")

    placed = (sized.withColumn("path", F.array(*levels)).join(plan, "path").drop("path")
              .withColumn("place", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole", "_id"), 1)))
    # The prefix ends in one of a leaf's 4,096 ranges of places; only that one is
    # looked at document by document.
    places = placed.where("rest > 0").groupBy("leaf", "rest", F.shiftright("place", 63 - _RANGE_BITS).alias("range"))
    running = lambda order: F.sum("_tokens").over(Window.partitionBy("leaf").orderBy(order))
    edge = written(places.agg(F.sum("_tokens").alias("_tokens")).withColumn("sum", running("range")).where("sum > rest")
            .groupBy("leaf").agg(F.min("range").alias("range"), F.min(F.col("sum") - F.col("_tokens")).alias("before")), "leaf-edges")
    last = written(placed.where("rest > 0").join(edge, "leaf").where(F.shiftright("place", 63 - _RANGE_BITS) == F.col("range"))
            .groupBy("leaf", "rest", "before", "place").agg(F.sum("_tokens").alias("_tokens")).withColumn("sum", running("place"))
            .where("before + sum > rest").groupBy("leaf").agg(F.min("place").alias("end")), "leaf-ends")
    extra = (F.col("rest") > 0) & (F.col("place") < F.coalesce("end", F.lit((1 << 63) - 1)))
    return (placed.join(last, "leaf", "left")
            .select(F.col("_id").alias(id_column), *levels, F.col("_tokens").alias("n_tokens"), (F.col("whole") + extra.cast("long")).alias("copies")))
