"""Near-duplicate embeddings by neighbour descent.

Random projection trees give every vector a first list of near neighbours.
Lists then improve by joining neighbours of neighbours: vectors that appear in
one list are compared with each other. Neighbours at or above the threshold are
links, and links make components.

A list that is full of links may hide further ones. Those to other components
are looked for among all vectors with such lists, in new trees and in lists that
leave out a vector's own component, until no components join. An audit compares
a sample of vectors with all others and asks for another round until enough of
their links lie within the components.

To count links, a vector's list then grows to its whole component. Members close
to the component's centre are linked with each other by the triangle inequality,
which needs no comparison; the others are compared block by block.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occulake.llm.components import connected_components
from occulake.llm.staging import written

#: Length of neighbour lists, trees, bits of a tree's sort key, and vectors compared at once.
NEIGHBOURS, TREES, TREE_BITS, LEAF = 10, 8, 30, 128
#: Vectors that the audit compares with all others, the recall it asks for, and rounds at most.
AUDITED, RECALL, ROUNDS = 500, 0.98, 6
#: Vectors of a block in comparisons within a component.
BLOCK = 512

LIST = "id long, near array<struct<cosine: double, id: long>>"


def unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one; what has no direction is left out."""
    for batch in batches:
        ids, found = [], []
        for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            if not value.is_valid or not len(value) or value.values.null_count:
                continue
            vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(vector).all() and (largest := np.abs(vector).max()) > 0:
                vector = vector / largest
                ids.append(key)
                found.append(vector / np.linalg.norm(vector))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.float64()))], names=["id", "vector"])


def stacked(column: pa.Array) -> np.ndarray:
    """Vectors as a matrix. Vectors of another length get columns of their own,
    so that they are at right angles to the rest."""
    size = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy()
    if len(size) and (size == size[0]).all():
        return flat.reshape(len(size), -1)
    out, cuts, at = np.zeros((len(size), sum(set(size.tolist())))), np.append(0, np.cumsum(size)), 0
    for kind in sorted(set(size.tolist())):
        for i in np.flatnonzero(size == kind):
            out[i, at:at + kind] = flat[cuts[i]:cuts[i + 1]]
        at += kind
    return out


def _lists(owner: np.ndarray, ids: np.ndarray, cosine: np.ndarray, k: int) -> pa.RecordBatch:
    """The k highest entries of each row as neighbour lists; owner: the rows' ids."""
    k = min(k, cosine.shape[1])
    best = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k else np.zeros((len(owner), 0), int)
    value, near = np.take_along_axis(cosine, best, 1), ids[best]
    keep = value > -2
    entries = pa.StructArray.from_arrays([pa.array(value[keep]), pa.array(near[keep])], ["cosine", "id"])
    cuts = np.append(0, np.cumsum(keep.sum(axis=1))).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(owner), pa.ListArray.from_arrays(pa.array(cuts), entries)], names=["id", "near"])


def _tree_keys(trees: int, seed: tuple[int, ...]):
    """A sort key for each tree: on which sides of its random planes a vector lies."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = stacked(batch.column(1))
            for tree in range(trees):
                planes = np.random.default_rng((*seed, tree)).normal(size=(vectors.shape[1], TREE_BITS))
                side = (vectors @ planes > 0) @ (1 << np.arange(TREE_BITS - 1, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(side + (tree << TREE_BITS)), batch.column(0), batch.column(1)], names=["place", "id", "vector"])
    return keys


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each stretch of a sorted partition with itself and the one before,
    except within a component."""
    ids, components, vectors = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in batches:
        for at in range(0, batch.num_rows, LEAF):
            piece = batch.slice(at, LEAF)
            own, new, component = piece.column(1).to_numpy(), piece.column(2), piece.column(3).to_numpy()
            all_ids, places = np.concatenate([ids, own]), np.concatenate([components, component])
            matrix = stacked(pa.concat_arrays([vectors, new]) if vectors is not None else new)
            cosine = matrix @ matrix.T
            cosine[places[:, None] == places[None, :]] = -3
            yield _lists(all_ids, all_ids, cosine, NEIGHBOURS)
            ids, components, vectors = own, component, new


def _merge(lists: DataFrame) -> DataFrame:
    """One list per vector: the nearest of all lists.

    A vector in the middle of a large cluster is in very many lists. They are
    merged task by task first, so that no group holds them all.
    """
    every = F.array_distinct(F.flatten(F.collect_list("near")))
    best = F.slice(F.sort_array(every, asc=False), 1, NEIGHBOURS).alias("near")
    return lists.groupBy("id", F.spark_partition_id().alias("task")).agg(best).groupBy("id").agg(best)


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all vectors that met in one vector's list, except within a component."""
    for batch in batches:
        for members in batch.column(0):
            ids, component = members.values.field("id").to_numpy(), members.values.field("component").to_numpy()
            matrix = stacked(members.values.field("vector"))
            cosine = matrix @ matrix.T
            cosine[component[:, None] == component[None, :]] = -3
            yield _lists(ids, ids, cosine, NEIGHBOURS)


def _sorted_by_tree(keys: DataFrame) -> DataFrame:
    return keys.select("place", "id", "vector", "component").repartitionByRange("place", F.xxhash64("id")).sortWithinPartitions("place", F.xxhash64("id"))


def _refine(lists: DataFrame, known: DataFrame, placed: DataFrame) -> DataFrame:
    """One round of the descent: vectors (id, vector, component) that meet in a
    list of ``known`` are compared, and ``lists`` take in what is nearer."""
    entries = known.select("id", F.explode("near.id").alias("near")).union(lists.select("id", "id"))
    members = (entries.toDF("list", "id").join(placed, "id").groupBy("list").agg(F.collect_list(F.struct("id", "vector", "component")).alias("members")).select("members"))
    return written(_merge(lists.union(members.mapInArrow(_join_neighbours, LIST))), "neighbour-lists")


def _links(lists: DataFrame, threshold: float) -> DataFrame:
    return lists.select("id", F.explode("near").alias("near")).where(F.col("near.cosine") >= threshold).select("id", F.col("near.id").alias("near"))


def _join_across(lists: DataFrame, members: DataFrame, vectors: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Join components (id, component) by links that full lists hide.

    Both ends of such a link have a list full of nearer ones, so only these
    vectors are searched. Members of a component in the same cell of a tree
    stand for each other there, so that a large component does not fill a
    stretch; lists then lead from them to their neighbours.
    """
    full = written(lists.where((F.size("near") >= NEIGHBOURS) & (F.element_at("near", -1)["cosine"] >= threshold)).join(vectors, "id"), "full-lists")
    for search in itertools.count():
        placed = full.join(members, "id").select("id", "vector", "component")
        if placed.select("component").distinct().limit(2).count() < 2:
            return members
        keys = placed.select("id", "vector").mapInArrow(_tree_keys(TREES, (seed, search)), "place long, id long, vector array<double>")
        cells = keys.join(placed.select("id", "component"), "id").groupBy("place", "component").agg(F.min(F.struct("id", "vector")).alias("one")).select("place", "component", "one.*")
        across = written(_merge(_sorted_by_tree(cells).mapInArrow(_leaves, LIST)), "lists-across")
        own = full.select("id", "near").join(across.select("id"), "id", "left_semi")
        found = _links(_refine(across, across.union(own), placed), threshold)
        pairs = found.join(members.toDF("id", "a"), "id").join(members.toDF("near", "b"), "near").select("a", "b").distinct()
        joined = written(connected_components(pairs), "joined-components")
        if joined.isEmpty():
            return members
        members = written(members.join(joined.toDF("component", "to"), "component", "left").select("id", F.coalesce("to", "component").alias("component")), "vector-components")


def _recall(truth: DataFrame, members: DataFrame) -> float:
    """Share of a vector's true links that lie in its component, as a mean over
    the vectors: those with few links count as much as those with many."""
    together = F.coalesce(F.col("ca") == F.col("cb"), F.lit(False)).cast("double")
    each = truth.join(members.toDF("a", "ca"), "a", "left").join(members.toDF("b", "cb"), "b", "left").groupBy("a").agg(F.avg(together).alias("share"))
    found = each.agg(F.avg("share")).first()[0]
    return 1.0 if found is None else found


def _true_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """All links of a bounded sample of vectors, by comparison with every vector."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).toArrow()
    ids, asked = sample.column("id").to_numpy(), sample.column("vector").combine_chunks()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * BLOCK):
                piece = batch.slice(at, 4 * BLOCK)
                matrix = stacked(pa.concat_arrays([asked, piece.column(1)]))
                i, j = np.nonzero(matrix[:len(ids)] @ matrix[len(ids):].T >= threshold)
                other = piece.column(0).to_numpy()[j]
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(other)], names=["a", "b"]).filter(pa.array(ids[i] != other))
    return vectors.mapInArrow(compare, "a long, b long")


def _linked_in_blocks(threshold: float):
    def count(key: tuple, group: pa.Table) -> pa.Table:
        """Links between a block of outer members and a block of any members."""
        outer, ids = group.column("asks").to_numpy(), group.column("id").to_numpy()
        inner = group.column("inner").to_numpy()
        matrix = stacked(group.column("vector").combine_chunks())
        linked = (matrix[outer] @ matrix[~outer].T >= threshold) & (ids[outer][:, None] != ids[~outer][None, :])
        # Inner members learn of their outer neighbours here, outer ones of all.
        return pa.table({"id": np.concatenate([ids[outer], ids[~outer][inner[~outer]]]), "n": np.concatenate([linked.sum(axis=1), linked.sum(axis=0)[inner[~outer]]]).astype(np.int64)})
    return count


def _count_links(members: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links) of all members (id, component), each compared with its whole component."""
    placed = members.join(vectors, "id")
    centre = placed.groupBy("component").agg(vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("centre"), F.count(F.lit(1)).alias("size"))
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    # Within half the threshold's angle of the centre, any two members are linked.
    half = math.cos(math.acos(threshold) / 2) + 1e-9
    placed = written(placed.join(centre, "component").withColumn("inner", product("vector", "centre") >= half * F.sqrt(product("centre", "centre")))
                     .select("component", "id", "vector", "inner", "size"), "component-members")
    inner = placed.where("inner").groupBy("component").agg((F.count(F.lit(1)) - 1).alias("n"))
    certain = placed.where("inner").select("component", "id").join(inner, "component").select("id", "n")

    outer = placed.where("not inner").groupBy("component").agg(F.count(F.lit(1)).alias("n_outer"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    block = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    open_ = placed.join(outer, "component")
    asks = open_.where("not inner").select("component", block("n_outer").alias("i"), every("size").alias("j"), F.lit(True).alias("asks"), "inner", "id", "vector")
    told = open_.select("component", every("n_outer").alias("i"), block("size").alias("j"), F.lit(False).alias("asks"), "inner", "id", "vector")
    compared = asks.union(told).groupBy("component", "i", "j").applyInArrow(_linked_in_blocks(threshold), "id long, n long")
    return certain.union(compared).groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", seed: int = 3) -> DataFrame:
    """Link vectors whose cosine similarity reaches ``threshold``.

    One row per vector: the id column, n_links (other vectors linked directly),
    component_id (smallest id that a chain of links reaches) and kept (whether
    it is the vector's own id). Cosines are taken in double precision and no
    link lies below the threshold; a few links may be missed. If an audit finds
    too many missing, an error is raised.
    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, and vectors of different length do not link. Of rows that
    repeat an id, one is used for the comparison.
    """
    source = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id is not null")
    vectors = written(source.mapInArrow(unit_vectors, "id long, vector array<double>").dropDuplicates(["id"]), "unit-vectors")
    alone = vectors.withColumn("component", F.col("id"))
    keys = vectors.mapInArrow(_tree_keys(TREES, (seed,)), "place long, id long, vector array<double>").withColumn("component", F.col("id"))
    lists = written(_merge(_sorted_by_tree(keys).mapInArrow(_leaves, LIST)), "neighbour-lists")
    truth = written(_true_links(vectors, threshold), "audited-links")
    for turn in range(ROUNDS):
        lists = _refine(lists, lists, alone)
        members = written(connected_components(_links(lists, threshold)), "vector-components").toDF("id", "component")
        members = _join_across(lists, members, vectors, threshold, seed + 1 + turn)
        recall = _recall(truth, members)
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"Only {recall:.3f} of the audited links were found after {ROUNDS} rounds; {RECALL} are needed")
    counted = _count_links(members, vectors, threshold)
    found = embeddings.select(id_column).withColumn("id", F.col(id_column).cast("long"))
    component = F.coalesce("component", "id")
    return (found.join(members, "id", "left").join(counted, "id", "left")
            .select(id_column, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")))
