"""Approximate nearest neighbours from a small index of random projections.

Every vector is projected to a few dimensions by a matrix of normal (2-stable) random numbers. The
squared projected distance, divided by the squared true one, then follows a chi-square distribution.
A kd-tree over the projections yields neighbours in the order of their projected distance, which are
verified on the original vectors. A query stops as soon as a vector nearer than its k-th best would
already have shown up with the wanted confidence.

The upper levels of the tree, fitted on a bounded sample, deal all vectors to cells; each cell builds
the lower levels itself. A first search of the query's own cell bounds its k-th distance, and only
cells that pass the same test against that bound are searched.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.vectors import block_size, matrix, nearest_per_query, search_blocks, usable_vectors

LEAF = 128
NORMAL_QUANTILES = {0.9: 1.2816, 0.95: 1.6449, 0.98: 2.0537, 0.99: 2.3263}


def chi_square_quantile(confidence: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NORMAL_QUANTILES[confidence] * math.sqrt(part)) ** 3


def kd_leaves(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Positions of the points in each leaf: halves along the widest side until they are small."""
    todo, done = [np.arange(len(points))], []
    while todo:
        at = todo.pop()
        side = np.ptp(points[at], axis=0)
        if len(at) <= leaf or side.max() == 0:
            done += [at[i : i + leaf] for i in range(0, len(at), leaf)]
            continue
        half = len(at) // 2
        at = at[np.argpartition(points[at, side.argmax()], half)]
        todo += [at[:half], at[half:]]
    return done


def _box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        x = points[:, d, None]
        total += np.maximum(np.maximum(low[:, d] - x, x - high[:, d]), 0) ** 2
    return total


def verify_incrementally(asked, own, seen, vectors, ids, projected, reach, k, limit):
    """(query position, vector position, score) of up to k neighbours for each query.

    reach: for each query, its squared length plus that of the longest vector; less twice a score,
    that is a squared distance. seen: the k-th best score known so far.
    """
    leaves = kd_leaves(projected[1], max(LEAF, len(ids) // 64))
    low = np.array([projected[1][x].min(0) for x in leaves])
    high = np.array([projected[1][x].max(0) for x in leaves])
    away = _box_distance(projected[0], low, high)
    order = np.argsort(away, axis=1)
    best, place = np.full((len(asked), k), -np.inf), np.full((len(asked), k), -1)
    least = seen.copy()
    rows = np.arange(len(asked))
    for turn in range(len(leaves)):
        leaf = order[rows, turn]
        rows_on = away[rows, leaf] <= np.maximum(reach[rows] - 2 * least[rows], 1e-9) * limit  # the stopping test
        rows, leaf = rows[rows_on], leaf[rows_on]
        if not len(rows):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        for part in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            query, at = rows[part], leaves[leaf[part[0]]]
            score = asked[query] @ vectors[at].T
            score[own[query, None] == ids[at]] = -np.inf
            enough = least[query]
            if len(at) > k:
                enough = np.maximum(enough, np.partition(score, len(at) - k, axis=1)[:, len(at) - k])
            row, column = np.nonzero((score >= enough[:, None] - 1e-9) & (score > -np.inf))
            if not len(row):
                continue
            score = np.round(score[row, column], 12)
            asking = np.unique(query[row])
            # The new ones and the best so far, each query's first k of both.
            who = np.concatenate([query[row], np.repeat(asking, k)])
            both = np.concatenate([score, best[asking].ravel()])
            where = np.concatenate([at[column], place[asking].ravel()])
            first = np.lexsort((ids[where], -both, who))
            who = who[first]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            first, who, rank = first[rank < k], who[rank < k], rank[rank < k]
            best[who, rank], place[who, rank] = both[first], where[first]
            least[asking] = np.maximum(least[asking], best[asking, -1])
    query, column = np.nonzero(np.isfinite(best) & (best >= seen[:, None] - 1e-9))
    found = place[query, column]
    exact = np.zeros(len(query))
    for d in range(asked.shape[1]):  # always added in this order, so equal vectors have equal scores
        exact += asked[query, d] * vectors[found, d]
    return query, found, exact


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    key: str,
    vector: str,
    k: int = 20,
    projections: int = 16,
    confidence: float = 0.98,
    sample: int = 20_000,
) -> DataFrame:
    """Each query's k vectors of other ids with the largest inner product found: query_id, rank, id, score.

    The tree's upper levels are fitted on at most ``sample`` vectors; every vector is indexed. Ties go
    to the smaller id, fewer than k candidates give fewer rows. Zero vectors, those of another
    dimension than the index (that of most sampled vectors) and what ``usable_vectors`` leaves out
    take no part.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    known = usable_vectors(vectors, key, vector).where(nonzero)
    # Of equal vectors only the k + 1 with the smallest ids can be among a query's first k.
    known = known.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    known = known.where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = usable_vectors(queries, key, vector).where(nonzero).checkpoint()
    result = "query_id long, id long, score double"
    drawn = known.orderBy(F.xxhash64("id")).limit(sample).select("vector", F.size("vector").alias("size")).toArrow()
    if not len(drawn):
        return nearest_per_query(known.sparkSession.createDataFrame([], result), k)
    sizes = np.bincount(drawn.column("size").to_numpy())
    dimension = int(sizes.argmax())
    known, asked = (x.where(F.size("vector") == dimension) for x in (known, asked))
    points = matrix(drawn.filter(pa.array(drawn.column("size").to_numpy() == dimension)).column("vector"))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, longest = known.agg(F.count("*"), F.max(squared)).first()
    size = block_size(n, dimension)
    turn = np.random.default_rng(11).standard_normal((dimension + 1, projections))

    def project(x: np.ndarray, candidates: bool) -> np.ndarray:
        """One more component makes all candidates equally long: the largest product is then nearest."""
        more = np.sqrt(np.maximum(longest - (x**2).sum(1), 0)) if candidates else np.zeros(len(x))
        return np.column_stack([x, more]) @ turn

    sampled = project(points, True)
    # (axis, threshold) of every inner node; cells are the leaves of a complete tree, each with a box.
    depth = max(0, min(math.ceil(math.log2(n / size)), int(math.log2(max(len(points) / 64, 1)))))
    splits, held = [], [np.arange(len(points))]
    low, high = [np.full(projections, -np.inf)], [np.full(projections, np.inf)]
    for _ in range(depth):
        parts, lows, highs = [], [], []
        for at, a, b in zip(held, low, high):
            axis = int(np.ptp(sampled[at], axis=0).argmax()) if len(at) else 0
            value = float(np.median(sampled[at, axis])) if len(at) else 0.0
            splits.append((axis, value))
            right = sampled[at, axis] > value
            parts += [at[~right], at[right]]
            upper, lower = b.copy(), a.copy()
            upper[axis], lower[axis] = min(upper[axis], value), max(lower[axis], value)
            lows += [a, lower]
            highs += [upper, b]
        held, low, high = parts, lows, highs
    axes, values = np.array([s[0] for s in splits], int), np.array([s[1] for s in splits])
    low, high = np.array(low), np.array(high)

    def cell_of(projected: np.ndarray) -> np.ndarray:
        node = np.zeros(len(projected), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (projected[np.arange(len(node)), axes[node]] > values[node])
        return node - (2**depth - 1)

    def place(candidates: bool):
        def apply(batches):
            for batch in batches:
                cell = cell_of(project(matrix(batch.column("vector")), candidates)) if len(batch) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(cell)], ["id", "vector", "cell"])

        return apply

    kind = dict(known.dtypes)["vector"]
    placed = f"id long, vector {kind}, cell long"
    known = known.select("id", "vector").mapInArrow(place(True), placed).checkpoint()
    asked = asked.select("id", "vector").mapInArrow(place(False), placed)
    filled = known.groupBy("cell").count().select("cell", F.greatest(F.lit(1), F.round(F.col("count") / size).cast("long")).alias("slices"))
    slices = {r["cell"]: r["slices"] for r in filled.collect()}  # at most 2**depth cells
    block = lambda part: F.concat_ws(" ", "cell", part).alias("block")
    own_slice = F.pmod(F.xxhash64("id"), F.coalesce("slices", F.lit(1)))
    known = known.join(F.broadcast(filled), "cell").select("id", "vector", block(own_slice))
    limit = chi_square_quantile(confidence, projections)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        own, ids, asked, vectors = left.column("id").to_numpy(), right.column("id").to_numpy(), matrix(left.column("vector")), matrix(right.column("vector"))
        query, found, score = verify_incrementally(
            asked, own, left.column("least").to_numpy(), vectors, ids, (project(asked, False), project(vectors, True)), (asked**2).sum(1) + longest, k, limit
        )
        return pa.table([pa.array(own[query]), pa.array(ids[found]), pa.array(score)], names)

    asked = asked.join(F.broadcast(filled), "cell", "left").select("id", "vector", "cell", own_slice.alias("slice"))
    home = asked.select("id", "vector", block(F.col("slice")), F.lit(float("-inf")).alias("least"))
    near = search_blocks(home, known, search, result).checkpoint()
    least = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    asked = asked.join(least, F.col("id") == F.col("query_id"), "left")
    asked = asked.select("id", "vector", "cell", "slice", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    cells = np.array(sorted(slices), np.int64)
    cells, parts = np.repeat(cells, [slices[c] for c in cells]), np.concatenate([np.arange(slices[c]) for c in cells])

    def spread(batches):
        """Every block but the one already searched that the query's bound does not rule out."""
        for batch in (b.slice(at, 1_000) for b in batches for at in range(0, len(b), 1_000)):
            x, least = matrix(batch.column("vector")), batch.column("least").to_numpy()
            away = _box_distance(project(x, False), low[cells], high[cells])
            open_ = away <= np.maximum((x**2).sum(1) + longest - 2 * least, 1e-9)[:, None] * limit
            own = (batch.column("cell").to_numpy()[:, None] == cells) & (batch.column("slice").to_numpy()[:, None] == parts)
            query, at = np.nonzero(open_ & ~own)
            rows = batch.select(["id", "vector", "least"]).take(pa.array(query))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells[at]), pa.array(parts[at])], ["id", "vector", "least", "cell", "slice"])

    further = asked.mapInArrow(spread, f"id long, vector {kind}, least double, cell long, slice long")
    further = further.select("id", "vector", block(F.col("slice")), "least")
    return nearest_per_query(near.unionByName(search_blocks(further, known, search, result)), k)
