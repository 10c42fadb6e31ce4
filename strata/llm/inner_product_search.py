"""Exact search for the largest inner products, pruned by vector lengths.

Within a block, vectors are tried from the longest to the shortest. By the Cauchy-Schwarz
inequality, length times length bounds an inner product, so a query is done once that bound falls
below its k-th best score. Before, vectors are rotated by their singular vectors, which gathers most
of the length in a few leading components: the inner product of those, plus the product of the
remaining lengths, is a closer bound that spares most full products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import block_size, matrix, nearest_per_query, search_blocks, usable_vectors

STEP = 512


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """(query position, vector position, score) of each query's k best vectors of another id.

    Vectors hold whole numbers with inner products under 2**40, so one exact number can order them
    by score and id.
    """
    by_id = np.argsort(ids, kind="stable")
    place = np.empty(len(ids))
    place[by_id] = np.arange(len(ids))
    length = np.sqrt((vectors**2).sum(1))
    order = np.argsort(-length, kind="stable")
    spread, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1]
    share = np.cumsum(spread[::-1]) / max(spread.sum(), 1e-300)
    lead = int(np.searchsorted(share, 0.8)) + 1
    turned, asked = vectors @ axes[:, :lead], queries @ axes[:, :lead]
    rest = np.sqrt(np.maximum(length**2 - (turned**2).sum(1), 0))
    size = np.sqrt((queries**2).sum(1))
    asked_rest = np.sqrt(np.maximum(size**2 - (asked**2).sum(1), 0))

    n = float(len(ids))
    best = np.full((len(queries), k), -np.inf)  # score * n - place, ascending from the k-th
    for first in range(0, len(order), STEP):
        at = order[first : first + STEP]
        least = np.ceil(best[:, 0] / n) - 1e-3  # a score from here on may still enter; rounding allowed
        going = np.flatnonzero(size * length[at[0]] * (1 + 1e-9) >= least)
        if not len(going):
            break
        bound = asked[going] @ turned[at].T + np.outer(asked_rest[going], rest[at]) * (1 + 1e-9)
        hopeful = bound + 1e-3 >= least[going, None]
        at = at[hopeful.any(0)]
        if not len(at):
            continue
        key = (queries[going] @ vectors[at].T) * n - place[at]
        key[own[going, None] == ids[at]] = -np.inf
        both = np.concatenate([best[going], key], 1)
        both.partition(both.shape[1] - k, axis=1)
        both = both[:, -k:]
        both.sort(axis=1)
        best[going] = both
    query, column = np.nonzero(np.isfinite(best))
    key = best[query, column]
    score = np.ceil(key / n)
    return query, by_id[(score * n - key).astype(np.int64)], score.astype(np.int64)


def largest_inner_products(queries: DataFrame, vectors: DataFrame, key: str, vector: str, k: int = 5) -> DataFrame:
    """Each query's k largest inner products with vectors of other ids: query_id, rank, id, score.

    Components are whole numbers. Fewer than k candidates give fewer rows, ties go to the smaller id,
    and only vectors of equal dimension meet. What ``usable_vectors`` leaves out takes no part.
    """
    candidates = usable_vectors(vectors, key, vector)
    asked = usable_vectors(queries, key, vector)
    n, dimension = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    parts = max(1, -(-n // block_size(n, dimension or 1)))
    block = lambda part: F.concat_ws(" ", F.size("vector"), part).alias("block")
    candidates = candidates.select("id", "vector", block(F.pmod(F.xxhash64("id"), F.lit(parts))))
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.select("id", "vector", block(F.col("slice")))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        own, ids = left.column("id").to_numpy(), right.column("id").to_numpy()
        query, found, score = best_products(matrix(left.column("vector")), own, matrix(right.column("vector")), ids, k)
        return pa.table([pa.array(own[query]), pa.array(ids[found]), pa.array(score)], names)

    return nearest_per_query(search_blocks(asked, candidates, search, "query_id long, id long, score long"), k)
