"""Hard negatives: vectors of another label that score nearly as high with an anchor as its positives do.

Anchors are joined by a spanning tree of short edges. The root scores every candidate of a task. From there on a
score is first bounded: a candidate c scores with a child anchor what it scores with the parent, plus or minus the
length of the edge between them times the norm of c. Only candidates whose bounds overlap the window that the child
asks for are scored again. Bounds never cut off a result, so the outcome is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlens.llm.stages import Scratch

TREE_ANCHORS = 4_096  # anchors per tree
CANDIDATES = 16_384  # candidates that one task call holds
BOUNDS = 1 << 22  # anchors x candidates whose bounds are held at once
_ANCHOR = "tree long, at int, parent int, edge double, anchor_id long, label int, v array<double>"
_FOUND = "anchor_id long, key long, top double, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector is not null and has neither null nor non-finite components."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(vector, lambda v: F.coalesce(finite(v), F.lit(False))), F.lit(False))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    whole = vectors.combine_chunks()
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def _once(rows: pa.Table, name: str) -> pa.Table:
    """Rows with each id once: of rows that repeat an id, that of the smallest label and vector."""
    ids = rows[name].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return rows
    order = np.lexsort([*_matrix(rows["v"]).T[::-1], rows["label"].to_numpy(), ids])
    return rows.take(order[np.unique(ids[order], return_index=True)[1]])


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimum spanning tree of the rows of x: their order, parents first, and per row in that order its parent's
    place (-1 for the root) and its distance from it."""
    norms = (x * x).sum(axis=1)
    least, nearest = np.full(len(x), np.inf), np.full(len(x), -1)
    order, parent = np.zeros(len(x), np.int64), np.full(len(x), -1)
    outside, now = np.ones(len(x), bool), 0
    for i in range(len(x)):
        order[i], parent[i], outside[now] = now, nearest[now], False
        far = norms + norms[now] - 2 * (x @ x[now])
        closer = outside & (far < least)
        least[closer], nearest[closer] = far[closer], i
        now = int(np.where(outside, least, np.inf).argmin())
    edges = np.linalg.norm(x[order] - x[order[np.maximum(parent, 0)]], axis=1)
    return order, parent, np.where(parent < 0, 0, edges)


def _planted(rows: pa.Table) -> pa.Table:
    """The anchors of one tree, parents first."""
    rows = _once(rows, "anchor_id")
    order, parent, edges = spanning_tree(_matrix(rows["v"]))
    rows = rows.take(order)
    places = [pa.array(np.arange(len(order)), pa.int32()), pa.array(parent, pa.int32()), pa.array(edges)]
    return pa.table([rows["tree"], *places, rows["anchor_id"], rows["label"], rows["v"]], [c.split()[0] for c in _ANCHOR.split(", ")])


class _Best:
    """The best k candidates of one window so far: highest scores, ties to smaller ids."""

    def __init__(self, key: int, bottom: float, top: float, k: int):
        self.key, self.bottom, self.top, self.k = key, bottom, top, k
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def least(self) -> float:
        """The lowest score that can still count."""
        return self.bottom if len(self.ids) < self.k else self.scores[-1]

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.least()) & (scores <= self.top)
        if fits.any():
            ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


def search(anchors: pa.Table, candidates: pa.Table, same_label: bool, k: int) -> pa.Table:
    """Each window's best k candidates, of the anchor's own label or of all others, among those given."""
    names = [c.split()[0] for c in _FOUND.split(", ")]
    wanted = [w or [] for w in anchors["windows"].to_pylist()]
    best = [[_Best(w["key"], w["bottom"], w["top"], k) for w in ws] for ws in wanted]
    if len(anchors) and len(candidates):
        anchors_x, own, own_id = _matrix(anchors["v"]), anchors["label"].to_numpy(), anchors["anchor_id"].to_numpy()
        parent, edges = anchors["parent"].to_numpy(), anchors["edge"].to_numpy()
        candidates = _once(candidates, "vec_id")
        x, labels, ids = _matrix(candidates["v"]), candidates["label"].to_numpy(), candidates["vec_id"].to_numpy()
        norms = np.linalg.norm(x, axis=1) * (1 + 1e-9)  # rounding must not narrow a bound
        step = max(256, BOUNDS // len(anchors))
        for start in range(0, len(x), step):
            part = slice(start, start + step)
            low, high = np.empty((2, len(anchors), len(x[part])))
            for i, windows in enumerate(best):
                if parent[i] < 0:
                    low[i] = high[i] = x[part] @ anchors_x[i]
                else:
                    reach = edges[i] * norms[part]
                    low[i], high[i] = low[parent[i]] - reach, high[parent[i]] + reach
                if not windows:
                    continue
                near = (high[i] >= min(w.least() for w in windows)) & (low[i] <= max(w.top for w in windows))
                near &= ((labels[part] == own[i]) == same_label) & (ids[part] != own_id[i])
                at = np.flatnonzero(near)
                scores = x[part][at] @ anchors_x[i]
                low[i, at] = high[i, at] = scores
                for w in windows:
                    w.add(ids[part][at], scores)
    rows = [(a, w.key, w.top, w.ids, w.scores) for a, ws in zip(anchors["anchor_id"].to_pylist(), best) for w in ws if len(w.ids)]
    sizes = [len(r[3]) for r in rows]
    repeated = [np.repeat(np.asarray([r[c] for r in rows], t), sizes) for c, t in ((0, np.int64), (1, np.int64), (2, np.float64))]
    joined = [np.concatenate([np.zeros(0, t), *(r[c] for r in rows)]) for c, t in ((3, np.int64), (4, np.float64))]
    return pa.table([pa.array(c) for c in repeated + joined], names)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has the columns vec_id, label and embedding; `anchors` selects the rows to mine for. Components are made
    whole numbers, floor(scale * x), and a score is the inner product of two vectors; higher scores come first, ties
    by smaller vec_id. An anchor's positives are its first `positives` other rows of the same label. For each, the
    first `negatives` rows of other labels follow that score at least `percent` % of the positive's score and at most
    all of it. Scores are exact as long as they stay below 2^53.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Shorter vectors count as if
    zeros followed. Of rows that repeat a vec_id one counts. An empty table, one label only, or negative scores of all
    positives give no rows. Other columns are ignored. Candidates are cut into parts and anchors into trees, which
    meet pair by pair, so no task holds more than one of each.
    """
    scratch = Scratch(vectors, "negatives")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), whole.alias("v"), anchors.alias("asks"))
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    trees, parts = max(1, -(-asking // TREE_ANCHORS)), max(1, -(-n // CANDIDATES))
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("v"))))

    def place(name: str, of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).alias(name)

    asked = rows.where("asks").select(place("tree", trees), F.col("vec_id").alias("anchor_id"), "label", "v")
    asked = scratch.store(asked.groupBy("tree").applyInArrow(_planted, _ANCHOR))
    each_tree = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))).alias("tree")
    dealt = rows.select("vec_id", "label", "v", place("part", parts), each_tree)
    each_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")

    def first(windows: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The first k rows of each window over all parts."""
        here = windows.select("*", each_part).groupBy("tree", "part")
        found = here.cogroup(dealt.groupBy("tree", "part")).applyInArrow(lambda a, c: search(a.sort_by("at"), c, same_label, k), _FOUND)
        order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    window = lambda key, bottom, top: F.struct(key.cast("long").alias("key"), bottom.cast("double").alias("bottom"), top.cast("double").alias("top"))
    anything = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    nearest = scratch.store(first(asked.withColumn("windows", anything), True, positives))
    # percent * positive <= 100 * negative <= 100 * positive, in whole numbers; no window where scores are negative.
    bottom = F.ceil(F.col("score") * percent / 100)
    asks = nearest.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window(F.col("vec_id"), bottom, F.col("score"))).alias("windows"))
    found = first(asked.join(asks, "anchor_id", "left"), False, negatives)
    long = lambda c, name: F.col(c).cast("long").alias(name)
    return found.select("anchor_id", long("key", "positive_id"), "rank", long("vec_id", "negative_id"), long("top", "positive_score"), long("score", "negative_score"))
