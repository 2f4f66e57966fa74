"""Approximate nearest neighbours by learned partitions.

On a bounded sample the neighbour graph is built and cut into parts of nearly equal size that few edges cross. A
small classifier learns from it which parts a vector's neighbours lie in. Every vector is filed under its most
probable part; a query visits the several parts it finds most probable, as many as the sample showed are needed
for the wanted recall, and ranks what lies there by exact inner products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlens.llm.stages import Scratch

SAMPLE = 8_192  # vectors to learn the parts from, or SAMPLE_PER_PART for each part if that is more
SAMPLE_PER_PART = 64
PART_ROWS = 1_024  # wanted vectors per part
MIN_PARTS, MAX_PARTS = 16, 1_024  # a larger table has larger parts, which are cut into pieces
HIDDEN = 128
RECALL = 0.94  # wanted on held-out vectors of the sample
CELL_ROWS = 32_768  # vectors that one task call holds: several parts, or a piece of a large one
CELL_VISITS = 65_536  # visits of queries to these parts that it answers
BLOCK_CELLS = 2_097_152  # cells of a matrix that learning holds at a time, whatever the sample and the parts


def _blocks(n: int, columns: int) -> Iterator[slice]:
    """Ranges of n rows whose matrix with so many columns has at most BLOCK_CELLS cells."""
    step = max(1, BLOCK_CELLS // max(1, columns))
    return (slice(i, min(i + step, n)) for i in range(0, n, step))


def sample_graph(x: np.ndarray, k: int, of: np.ndarray | None = None) -> np.ndarray:
    """Each row's k rows of largest inner product, itself excluded; with `of`, the same for those rows, which are not
    in x."""
    k = min(k, len(x) - (of is None))
    rows = x if of is None else of
    out = np.zeros((len(rows), k), np.int64)
    for at in _blocks(len(rows), len(x)):
        s = rows[at] @ x.T
        if of is None:
            s[np.arange(len(s)), np.arange(at.start, at.stop)] = -np.inf
        out[at] = np.argpartition(np.negative(s, out=s), k - 1, axis=1)[:, :k]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """Parts of nearly equal size: every vertex moves to where most of its neighbours are, as long as there is
    room, those with most to gain first."""
    room = int(np.ceil(1.1 * len(x) / parts))
    centres = x[rng.choice(len(x), parts, replace=False)]
    part = _fill(lambda rows: x[rows] @ centres.T, len(x), parts, room)
    here, there = np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()
    ends, others = np.concatenate([here, there]), np.concatenate([there, here])
    others, degree = others[np.argsort(ends, kind="stable")], np.bincount(ends, minlength=len(x))
    first = np.cumsum(degree) - degree

    def votes(rows: np.ndarray) -> np.ndarray:
        n = degree[rows]
        edges = np.arange(n.sum()) + np.repeat(first[rows] - (np.cumsum(n) - n), n)
        cells = np.repeat(np.arange(len(rows)), n) * parts + part[others[edges]]
        found = np.bincount(cells, minlength=len(rows) * parts).reshape(-1, parts).astype(np.float64)
        found[np.arange(len(rows)), part[rows]] += 0.5
        return found

    for _ in range(rounds):
        moved = _fill(votes, len(x), parts, room)
        if (moved == part).all():
            break
        part = moved
    return part


def _fill(liking: Callable[[np.ndarray], np.ndarray], n: int, parts: int, room: int) -> np.ndarray:
    """Give each of n rows the part it likes best that still has room; the most decided rows choose first. `liking`
    tells how much some rows like every part, and is asked for a block of rows at a time."""
    part = np.full(n, -1)
    free = np.full(parts, room)
    while (left := np.flatnonzero(part < 0)).size:
        best, most = np.zeros(len(left), np.int64), np.zeros(len(left))
        for at in _blocks(len(left), parts):
            open_ = np.where(free > 0, liking(left[at]), -np.inf)
            best[at], most[at] = open_.argmax(axis=1), open_.max(axis=1)
        order = np.lexsort((-most, best))
        rank = np.arange(len(left)) - np.searchsorted(best[order], best[order])
        taken = order[rank < free[best[order]]]
        part[left[taken]] = best[taken]
        free -= np.bincount(best[taken], minlength=len(free))
    return part


class Router:
    """The classifier: one hidden layer, trained on the parts of a vector's neighbours."""

    def __init__(self, x: np.ndarray, target: Callable[[np.ndarray], np.ndarray], parts: int, rng: np.random.Generator, epochs: int = 30):
        d = x.shape[1]
        self.scale = float(1 / (np.linalg.norm(x, axis=1).mean() + 1e-12))
        self.w = [rng.normal(0, np.sqrt(2 / d), (d, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.05, (HIDDEN, parts)), np.zeros(parts)]
        mean, square, t = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), 256):
                a, y = x[order[i : i + 256]] * self.scale * 4, target(order[i : i + 256])
                h = np.maximum(0, a @ self.w[0] + self.w[1])
                g = (_softmax(h @ self.w[2] + self.w[3]) - y) / len(a)
                back = (g @ self.w[2].T) * (h > 0)
                t += 1
                for w, m, s, grad in zip(self.w, mean, square, (a.T @ back, back.sum(0), h.T @ g, g.sum(0))):
                    m += 0.1 * (grad - m)
                    s += 0.001 * (grad * grad - s)
                    w -= 0.003 * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)

    def ranked(self, x: np.ndarray, n: int) -> np.ndarray:
        """The n most probable parts of each row, most probable first."""
        out = np.zeros((len(x), min(n, len(self.w[3]))), np.int32)
        for at in _blocks(len(x), len(self.w[3])):
            h = np.maximum(0, x[at] * self.scale * 4 @ self.w[0] + self.w[1])
            out[at] = np.argsort(-(h @ self.w[2] + self.w[3]), axis=1, kind="stable")[:, :n]
        return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def learn(x: np.ndarray, parts: int, k: int, seed: int = 7) -> tuple[Router | None, int]:
    """A router for `parts` parts, and how many of them a query must visit; no router for a single part."""
    if parts < 2:
        return None, 1
    rng = np.random.default_rng(seed)
    x = x[rng.permutation(len(x))].astype(np.float64)
    fit, held = x[: len(x) * 7 // 8], x[len(x) * 7 // 8 :]
    graph = sample_graph(fit, k)
    part = balanced_parts(fit, graph, parts, rng)

    def target(rows: np.ndarray) -> np.ndarray:
        """Half of a row's weight on its own part, half spread over those of its neighbours."""
        cells = np.repeat(np.arange(len(rows)), graph.shape[1]) * parts + part[graph[rows]].ravel()
        near = np.bincount(cells, np.full(len(cells), 1 / graph.shape[1]), len(rows) * parts).reshape(-1, parts)
        near *= 0.5
        near[np.arange(len(rows)), part[rows]] += 0.5
        return near

    router = Router(fit, target, parts, rng)
    filed = router.ranked(fit, 1)[:, 0]
    near = filed[sample_graph(fit, k, held)]
    at = np.zeros(near.shape, np.int64)
    for some in _blocks(len(held), parts):
        at[some] = np.take_along_axis(np.argsort(router.ranked(held[some], parts), axis=1), near[some], axis=1)
    return router, 1 + int(np.quantile(at, RECALL, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, no null or non-finite component."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(vector, lambda v: F.coalesce(finite(v), F.lit(False))) & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for the rows of `vectors` (vec_id, embedding) that `queries` selects, the k
    nearest other rows found, by inner product in double precision; equal scores go to the smaller vec_id.

    Null and zero vectors, those with a null or non-finite component, those of another length than most, and rows
    without an id take no part. Equal vectors are filed and compared once, with their k + 1 smallest ids, which is
    all that a result can hold; a repeated row counts once. An empty table gives no rows.
    """
    scratch = Scratch(vectors, "neighbours")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("v"), queries.alias("asks"))
    rows = rows.where(usable(F.col("v")) & F.col("vec_id").isNotNull())
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    key = [F.xxhash64("v").alias("key"), F.xxhash64(F.lit(1), "v").alias("key2")]
    rows = scratch.store(rows.where(F.size("v") == usual["n"]).select(*key, "vec_id", "v", "asks"))

    copies = Window.partitionBy("key", "key2").orderBy("vec_id")
    few = rows.withColumn("n", F.dense_rank().over(copies)).where(F.col("n") <= k + 1)
    distinct = few.groupBy("key", "key2").agg(F.any_value("v").alias("v"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
    distinct = scratch.store(distinct)
    asked = rows.where("asks").select("key", "key2", "vec_id").distinct()

    n = distinct.count()
    parts = max(MIN_PARTS, min(MAX_PARTS, n // PART_ROWS)) if n >= MIN_PARTS * (k + 1) else 1  # fewer are all neighbours
    wanted = max(SAMPLE, SAMPLE_PER_PART * parts)
    # The rows of smallest key. Keys are evenly spread hashes, so few more than those wanted have to be compared.
    share = min(1.0, (wanted + 8 * wanted**0.5) / max(1, n))
    low = distinct.select("v", "key").where(F.col("key") <= min(2**63 - 1, int(share * 2**64) - 2**63))
    sample = low.orderBy("key").limit(wanted).toArrow()["v"].combine_chunks()
    router, visits = learn(sample.flatten().to_numpy().reshape(len(sample), -1), parts, k)
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part = shared.value.ranked(_matrix(b["v"]), 1)[:, 0] if shared.value else np.zeros(b.num_rows)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(part.astype(np.int32))], [*b.schema.names, "part"])

    filed = scratch.store(distinct.mapInArrow(file, "key long, key2 long, v array<float>, ids array<long>, part int"))
    sizes = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}  # at most MAX_PARTS rows
    held = np.asarray([sizes.get(p, 0) for p in range(parts)])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ranked = shared.value.ranked(_matrix(b["v"]), parts) if shared.value else np.zeros((b.num_rows, 1), np.int64)
            # As many parts as usually needed, or more until they hold k others, whatever their sizes.
            enough = (np.cumsum(held[ranked], axis=1) <= k).sum(axis=1) + 1
            n = np.minimum(np.maximum(enough, visits), ranked.shape[1])
            row, at = np.repeat(np.arange(b.num_rows), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            columns = [b[c].take(pa.array(row)) for c in ("key", "key2", "v")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ranked[row, at].astype(np.int32))], ["key", "key2", "v", "part"])

    visiting = filed.join(asked.select("key", "key2").distinct(), ["key", "key2"], "left_semi").select("key", "key2", "v")
    visiting = scratch.store(visiting.mapInArrow(route, "key long, key2 long, v array<float>, part int"))
    busy = [(r["part"], sizes[r["part"]], r["count"]) for r in visiting.groupBy("part").count().collect() if r["part"] in sizes]
    layout = F.broadcast(vectors.sparkSession.createDataFrame(cells(busy), "part int, piece int, pieces int, cell int, columns int"))

    there = filed.join(layout, "part").where(F.pmod("key", "pieces") == F.col("piece"))
    there = there.withColumn("column", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
    came = visiting.join(layout, "part").withColumn("column", F.pmod("key", "columns").cast("int"))
    place = [F.col(c).alias(c) for c in ("cell", "column", "part", "key", "key2", "v")]
    pairs = came.select(*place).groupBy("cell", "column").cogroup(there.select("cell", "column", "part", "v", "ids").groupBy("cell", "column"))
    found = pairs.applyInArrow(lambda here, there: _best(here, there, k + 1), "key long, key2 long, score double, ids array<long>")

    best = Window.partitionBy("key", "key2").orderBy(F.desc("score"), "vec_id")
    found = found.select("key", "key2", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    lists = found.groupBy("key", "key2").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))
    near = asked.withColumnRenamed("vec_id", "query_id").join(lists, ["key", "key2"])
    near = near.withColumn("near", F.filter("near", lambda c: c["vec_id"] != F.col("query_id")))
    return near.select("query_id", F.posexplode(F.slice("near", 1, k)).alias("at", "c")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("c.vec_id").alias("vec_id"), F.col("c.score").alias("score")
    )


def cells(parts: list) -> list[tuple[int, int, int, int, int]]:
    """Where each part, given as (part, vectors, visits), is compared: (part, piece, pieces, cell, columns). Small parts
    share a cell, so a query's results from them are merged there; large ones are cut into pieces; the queries of a
    busy cell are dealt over several columns."""
    out, cell, rows, members = [], 0, 0, []

    def close() -> None:
        columns = -(-sum(v for _, v in members) // CELL_VISITS)
        out.extend((p, 0, 1, cell, columns) for p, _ in members)

    for part, count, visits in sorted(tuple(p) for p in parts):
        if count > CELL_ROWS:
            continue
        if rows + count > CELL_ROWS:
            close()
            cell, rows, members = cell + 1, 0, []
        rows += count
        members.append((part, visits))
    close()
    for part, count, visits in parts:
        pieces = -(-count // CELL_ROWS)
        for piece in range(pieces if pieces > 1 else 0):
            cell += 1
            out.append((part, piece, pieces, cell, -(-visits // CELL_VISITS)))
    return out


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _best(here: pa.Table, there: pa.Table, n: int) -> pa.Table:
    """Each query's n best distinct vectors among the visited parts of one cell; equal scores go to the smaller
    first id."""
    names = ["key", "key2", "score", "ids"]
    if not here.num_rows or not there.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()))], names)
    q, x, ids = _matrix(here["v"]), _matrix(there["v"]), there["ids"].combine_chunks()
    first = ids.flatten().to_numpy()[np.asarray(ids.offsets)[:-1] - ids.offsets[0].as_py()]
    wanted, part = here["part"].to_numpy(), there["part"].to_numpy()
    keys = np.stack([here["key"].to_numpy(), here["key2"].to_numpy()], axis=1)
    _, row, query = np.unique(keys, axis=0, return_index=True, return_inverse=True)
    asks, found, scores = [], [], []
    for p in np.unique(part):
        members, visitors = np.flatnonzero(part == p), np.flatnonzero(wanted == p)
        for i in range(0, len(visitors), 512):
            some = visitors[i : i + 512]
            rough = q[some] @ x[members].T
            least = np.partition(rough, -min(n, len(members)), axis=1)[:, -min(n, len(members))]
            a, c = np.nonzero(rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
            asks.append(query[some[a]])
            found.append(members[c])
            scores.append((q[some[a]] * x[members[c]]).sum(axis=1))  # in one fixed order of addition
    ask, at, score = (np.concatenate(v) if v else np.zeros(0, np.int64) for v in (asks, found, scores))
    order = np.lexsort((first[at], -score, ask))
    ask, at, score = ask[order], at[order], score[order]
    kept = np.arange(len(ask)) - np.searchsorted(ask, ask) < n
    who = row[ask[kept]]
    return pa.table([pa.array(keys[who, 0]), pa.array(keys[who, 1]), pa.array(score[kept].astype(np.float64)), ids.take(pa.array(at[kept]))], names)
