"""Hard negatives: vectors that are close to an anchor, though not as close as its positives, and have
another label.

The anchors of a block are joined to a tree of short edges. An anchor's score with a vector differs
from that of its parent by the edge's length times the vector's norm at most. So from exact scores at
the root, bounds follow along the edges, and only vectors whose bounds meet a window that is still
of interest are scored again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_folder

#: Anchors that are searched for together; each such block reads all vectors twice.
ANCHORS = 8_192

SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Tree:
    """Anchors in an order where a parent comes before its children; the first has parent -1."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The tree of least total edge length, children after their parents and close to them."""
    n = len(ids)
    near, parent = np.full(n, np.inf), np.full(n, -1)
    open_, now = np.ones(n, bool), 0
    for _ in range(n - 1):
        open_[now] = False
        far = np.sqrt(((vectors - vectors[now]) ** 2).sum(axis=1))
        closer = open_ & (far < near)
        near[closer], parent[closer] = far[closer], now
        now = int(np.where(open_, near, np.inf).argmin())
    children: list[list[int]] = [[] for _ in range(n)]
    for child in np.flatnonzero(parent >= 0).tolist():
        children[parent[child]].append(child)
    order, stack = [], [0]
    while stack:
        order.append(stack.pop())
        stack += children[order[-1]]
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    parents = np.where(parent[order] >= 0, place[parent[order]], -1)
    return Tree(ids[order], labels[order], vectors[order], parents, np.where(parents >= 0, near[order], 0))


class Search:
    """The best ``keep`` vectors for each anchor and window of scores, of its own label or of others;
    higher scores come first, then smaller ids."""

    def __init__(self, tree: Tree, low: np.ndarray, high: np.ndarray, same: bool, keep: int):
        self.tree, self.low, self.high, self.same, self.keep = tree, low.copy(), high, same, keep
        none = np.zeros(0), np.zeros(0, np.int64)
        self.best = [[none] * low.shape[1] for _ in tree.ids]
        self.children = np.bincount(tree.parents[1:], minlength=len(tree.ids))
        self.scored = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree, norms = self.tree, np.sqrt((vectors**2).sum(axis=1))
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        waiting = self.children.copy()
        for i, parent in enumerate(tree.parents.tolist()):
            if parent < 0:
                least = vectors @ tree.vectors[i]
                most = least.copy()
            else:
                slack = tree.edges[i] * norms + 1e-3  # scores are whole numbers
                least, most = bounds[parent][0] - slack, bounds[parent][1] + slack
                waiting[parent] -= 1
                if not waiting[parent]:
                    del bounds[parent]
            wanted = np.zeros(len(ids), bool)
            for low, high in zip(self.low[i], self.high[i], strict=True):
                wanted |= (most >= low) & (least <= high)
            at = np.flatnonzero(wanted & ((labels == tree.labels[i]) == self.same) & (ids != tree.ids[i]))
            scores = vectors[at] @ tree.vectors[i]
            self.scored += len(at)
            least[at] = most[at] = scores
            if waiting[i]:
                bounds[i] = least, most
            for w in range(self.low.shape[1]):
                inside = (scores >= self.low[i, w]) & (scores <= self.high[i, w])
                if inside.any():
                    self._keep(i, w, scores[inside], ids[at[inside]])

    def _keep(self, i: int, w: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.best[i][w][0], scores), np.append(self.best[i][w][1], ids)
        first = np.lexsort((ids, -scores))[: self.keep]
        self.best[i][w] = scores[first], ids[first]
        if len(first) == self.keep:
            self.low[i, w] = scores[first[-1]]

    def found(self) -> pa.RecordBatch:
        rows = [(i, w, int(v), int(s)) for i, windows in enumerate(self.best) for w, b in enumerate(windows) for s, v in zip(*b, strict=True)]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "window", "vec_id", "score"])


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, size)


def _best(rows: DataFrame, size: int, search: tuple) -> DataFrame:
    """``anchor``, ``window``, ``vec_id``, ``score`` and ``rank`` of the best rows for a :class:`Search`,
    given by its arguments. A task passes on no more than it keeps."""
    given = rows.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Search(*given.value)
        for batch in batches:
            if batch.num_rows:
                own.add(batch.column(0).to_numpy(), batch.column(1).to_numpy(), _vectors(batch.column(2), size))
        yield own.found()

    found = rows.select("vec_id", "label", "v").mapInArrow(run, "anchor long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search[-1])


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows with its label: the best ``negatives`` rows
    of other labels whose score is from ``least`` to ``most`` hundredths of the positive's.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A score is the
    inner product after each number x has become ``floor(scale * x)``. Rows take no part if a column is
    null, a number is null or not finite, or the length isn't the most common one. Every other row
    counts, repeated ones too. Anchors are collected in blocks of some ``ANCHORS``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = valid.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("v"), is_anchor.alias("is_anchor"))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    spark = vectors.sparkSession
    if common is None or not common.size or not common.anchors:
        return spark.createDataFrame([], SCHEMA)
    size, blocks = common.size, -(-common.anchors // ANCHORS)
    rows, folder = rows.where(F.size("v") == size), run_folder(spark, "hard_negatives")
    for block in range(blocks):
        some = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)) == block))
        anchors = sorted(some.select("vec_id", "label", "v").collect())
        if not anchors:
            continue
        ids, labels, v = (np.array(x) for x in zip(*anchors, strict=True))
        tree = spanning_tree(ids, labels, v.astype(np.float64))
        everything = np.full((len(ids), 1), np.inf)
        best = _best(rows, size, (tree, -everything, everything, True, positives)).collect()
        low, high = np.full((2, len(ids), positives), np.nan)
        for r in best:
            low[r.anchor, r["rank"] - 1], high[r.anchor, r["rank"] - 1] = -(-least * r.score // 100), most * r.score // 100
        pairs = [(r.anchor, r["rank"] - 1, int(tree.ids[r.anchor]), r.vec_id, r.score) for r in best]
        known = spark.createDataFrame(pairs, "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        found = _best(rows, size, (tree, low, high, False, negatives)).join(known, ["anchor", "window"])
        found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        found.select(*(f.split()[0] for f in SCHEMA.split(", "))).write.mode("append").parquet(folder)
    return spark.read.schema(SCHEMA).parquet(folder)
