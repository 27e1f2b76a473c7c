"""Near copies among embedding vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction. Vectors
close to a split go to both sides, so that near ones part rarely, and several
trees make it unlikely that they part in all. Vectors are compared within
leaves only; links are verified by their cosine and joined to groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import components
from logloom.session import materialize

MIN_COSINE = 0.95
# Near vectors may part at each level, so there is a tree for each, and at least so many.
LEAST_TREES = 6
LEAF_VECTORS = 512
# Half the width of the band around a split whose vectors go to both sides, as
# a share of the largest projected distance of two linked vectors.
SPILL = 0.03
# The trees' thresholds are medians of so many vectors, drawn by a hash of their id.
SAMPLE_VECTORS = 20_000
LEAST_IN_NODE = 16
# Vectors of a leaf that are compared in one task; larger leaves are compared block by block.
BLOCK_VECTORS = 1_000
SEED = 11


def usable(vector: str):
    """True where a vector has a direction: no null, no non-finite number, not all zero."""
    column = F.col(vector)
    return (column.isNotNull() & F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(
        x.cast("double")) & (F.abs(x) != float("inf"))), F.lit(False))
        & F.coalesce(F.exists(column, lambda x: x != 0), F.lit(False)))


def unit_rows(vectors: list[np.ndarray]) -> np.ndarray:
    matrix = np.array(vectors, np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Forest:
    """Random-projection trees of equal depth over vectors of one length.

    All nodes of a level share a direction but split at their own median. A
    level's nodes without enough sampled vectors split at the level's median.
    """

    def __init__(self, sample: np.ndarray, vectors: int, min_cosine: float = MIN_COSINE):
        draw = np.random.default_rng(SEED)
        self.length = sample.shape[1]
        self.depth = max(0, int(np.ceil(np.log2(max(1, vectors) / LEAF_VECTORS))))
        self.trees = max(LEAST_TREES, self.depth)
        directions = draw.normal(size=(self.trees, self.depth, self.length))
        self.directions = directions / np.linalg.norm(directions, axis=2, keepdims=True)
        self.band = SPILL * np.sqrt(2 - 2 * min_cosine)
        self.medians: list[list[tuple[np.ndarray, np.ndarray, float]]] = []
        for tree in range(self.trees):
            node, levels = np.zeros(len(sample), np.int64), []
            for level in range(self.depth):
                along = sample @ self.directions[tree, level]
                order = np.lexsort((along, node))
                found, start, count = np.unique(node[order], return_index=True, return_counts=True)
                middle = along[order][start + count // 2]
                enough = count >= LEAST_IN_NODE
                levels.append((found[enough], middle[enough], float(np.median(along))))
                node = 2 * node + (along >= self._split(levels[-1], node))
            self.medians.append(levels)

    @staticmethod
    def _split(level: tuple, node: np.ndarray) -> np.ndarray:
        found, middle, general = level
        if not len(found):
            return np.full(len(node), general)
        at = np.minimum(np.searchsorted(found, node), len(found) - 1)
        return np.where(found[at] == node, middle[at], general)

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and leaf, a leaf's number being unique among all trees."""
        found = []
        for tree in range(self.trees):
            along = rows @ self.directions[tree].T if self.depth else None
            row, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                off = along[row, level] - self._split(self.medians[tree][level], node)
                low, high = off < self.band, off >= -self.band
                row = np.concatenate([row[low], row[high]])
                node = np.concatenate([2 * node[low], 2 * node[high] + 1])
            found.append((row, node + (tree << 56)))
        return np.concatenate([r for r, _ in found]), np.concatenate([n for _, n in found])


def compare(rows: np.ndarray, copies: np.ndarray, leaves: list[np.ndarray], leaf: int,
            blocks: np.ndarray, between: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row to others, and the first row of its group, within one leaf.

    Pairs that share an earlier leaf are counted there. With ``between`` only
    pairs from different ``blocks`` count.
    """
    linked = rows @ rows.T >= min_cosine
    np.fill_diagonal(linked, False)
    if between:
        linked &= blocks[:, None] != blocks[None, :]
    active = np.flatnonzero(linked.any(axis=1))
    count, first = np.zeros(len(rows), np.int64), np.arange(len(rows))
    if not len(active):
        return count, first
    linked = linked[np.ix_(active, active)]
    earlier = [own[own < leaf] for own in (leaves[i] for i in active)]
    if total := sum(map(len, earlier)):
        _, column = np.unique(np.concatenate(earlier), return_inverse=True)
        shared = np.zeros((len(active), column.max() + 1), np.float32)
        shared[np.repeat(np.arange(len(active)), [*map(len, earlier)]), column[:total]] = 1
        fresh = linked & (shared @ shared.T == 0)
    else:
        fresh = linked
    count[active] = fresh @ copies[active]
    group = np.arange(len(active))
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], len(active)).min(axis=1))
        if (least == group).all():
            break
        group = least
    first[active] = active[group]
    return count, first


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and groups of every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked when their cosine, in double precision, is at least
    ``min_cosine``. Returns ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable over links)
    and ``kept``, true for one vector of each group. Vectors that are null, zero
    or hold null or non-finite numbers link with nothing, and others only with
    vectors of their own length. Equal vectors are compared once, and each counts the others as
    links; so do repeated rows. An empty table gives no rows.
    """
    rows = vectors.select("vec_id", F.when(usable("embedding"), F.col("embedding")).alias("vector"))
    distinct = materialize(rows.filter("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sample = distinct.select("vector", F.xxhash64("first_id").alias("_draw")).orderBy(
        "_draw").limit(SAMPLE_VECTORS).toArrow()["vector"].to_pylist()
    length = Counter(map(len, sample)).most_common(1)[0][0] if sample else 1
    forest = Forest(unit_rows([x for x in sample if len(x) == length] or [[1.0]]),
                    distinct.count(), min_cosine)

    def place(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                sizes = part.column(0).value_lengths().to_numpy()
                for size in np.unique(sizes):
                    chosen = np.flatnonzero(sizes == size)
                    own = part.take(pa.array(chosen))
                    if size == length:
                        row, leaf = forest.leaves(unit_rows(own.column(0).to_pylist()))
                    else:  # vectors of another length have a leaf to themselves
                        row, leaf = np.arange(len(chosen)), np.full(len(chosen), -int(size))
                    order = np.lexsort((leaf, row))
                    row, leaf = row[order], leaf[order]
                    ends = np.cumsum(np.bincount(row, minlength=len(chosen)))
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, pa.ListArray.from_arrays(
                            pa.array([0, *ends], pa.int32()), pa.array(leaf))],
                        ["vector", "first_id", "copies", "leaves"])

    kind = dict(distinct.dtypes)["vector"]
    placed = materialize(distinct.mapInArrow(
        place, f"vector {kind}, first_id long, copies long, leaves array<long>"), "leaves")
    blocks = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    spread = placed.withColumn("leaf", F.explode("leaves")).join(blocks, "leaf").withColumn(
        "block", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = spread.withColumns({"low": F.least("block", "other"),
                                 "high": F.greatest("block", "other")})

    def compare_leaf(key, table):
        import pyarrow as pa

        leaf, low, high = (x.as_py() for x in key)
        ids = table["first_id"].to_numpy()
        rows = unit_rows(table["vector"].to_pylist())
        leaves = [np.array(x) for x in table["leaves"].to_pylist()]
        count, first = compare(rows, table["copies"].to_numpy(), leaves, leaf,
                               table["block"].to_numpy(), low != high, min_cosine)
        told = np.flatnonzero((count > 0) | (first != np.arange(len(ids))))
        return pa.table({"id": ids[told], "links": count[told], "near": ids[first[told]]})

    found = materialize(paired.select("leaf", "low", "high", "block", "first_id", "copies",
                                      "vector", "leaves").groupBy("leaf", "low", "high")
                        .applyInArrow(compare_leaf, "id long, links long, near long"), "near")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    named = (distinct.join(links, F.col("first_id") == links["id"], "left").drop("id")
             .join(groups, F.col("first_id") == groups["id"], "left")
             .select(F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col(
                 "copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("group")))
    component = F.coalesce("group", "vec_id")
    return rows.join(named, F.col("vector") == F.col("_vector"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
