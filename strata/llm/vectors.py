"""Vector columns: cleaning, numpy views, and searches of blocks of vectors by blocks of queries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 32
SMALLEST_BLOCK = 2_048
COMPONENTS_PER_BLOCK = 2**23


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector of floats or doubles), one row per id. Null ids, null or empty vectors and vectors with a
    null or non-finite component are left out; of rows that share an id, the smallest vector stays."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    kind = "array<float>" if dict(df.dtypes)[vector] == "array<float>" else "array<double>"
    vectors = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"))
    vectors = vectors.where((F.size("vector") > 0) & F.col("id").isNotNull() & ~F.exists("vector", wrong))
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1 if len(column) else 0)


def block_size(vectors: int, dimension: int) -> int:
    """Candidates per block. Every query may have to meet every block, so there are about ``BLOCKS`` of them
    however many vectors there are, until a block's vectors reach ``COMPONENTS_PER_BLOCK``."""
    return max(1, min(max(SMALLEST_BLOCK, -(-vectors // BLOCKS)), COMPONENTS_PER_BLOCK // max(dimension, 1)))


def search_blocks(queries: DataFrame, candidates: DataFrame, search, schema: str) -> DataFrame:
    """Run ``search(query table, candidate table)`` for the rows that share the text ``block``.

    A task holds the candidates of one block, which come first, while the block's queries pass in batches. So
    each candidate is shuffled once, and memory does not depend on the number of queries.
    """
    rows = candidates.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def apply(batches):
        block, held = None, []
        for batch in batches:
            if not len(batch):
                continue
            names = batch.column("block").dictionary_encode().indices.to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(names) != 0) | (asks[1:] != asks[:-1])) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)]):
                rows, name = batch.slice(first, last - first), batch.column("block")[first].as_py()
                if name != block:
                    block, held = name, []
                if not asks[first]:
                    held.append(rows)
                elif held:
                    yield from search(pa.Table.from_batches([rows]), pa.Table.from_batches(held)).to_batches()

    return rows.repartition(4 * BLOCKS, "block").sortWithinPartitions("block", "asks").mapInArrow(apply, schema)


def nearest_per_query(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query with their rank, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
