"""Compression of vectors to one byte per part, by codebooks that integer k-means improves.

A vector's components become whole steps of 1/256, and it is cut into equal parts. Each part position
has a codebook of up to 64 entries; a vector's code names the nearest entry of each part.

Vectors are stored once in flat chunks. Inside a chunk every part is sorted along a Hilbert curve and
cut into blocks of ``BLOCK`` neighbours, each with the box around its points and their sum. A round
compares boxes with entries first: an entry whose least distance to a box exceeds the greatest
distance of another one can't be nearest to any point inside. The few entries left are a block's
shortlist. A block with a single one adds its stored sum; the others are evaluated in exact integers.
Rounds read the chunks without a shuffle, and only sums per entry, of fixed size, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import scratch_root

STEPS = 256
BLOCK = 256
CHUNK_ROWS = 1 << 16
CHUNK_VALUES = 1 << 23


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells`` (whole numbers below 2**bits) on the Hilbert curve."""
    x = cells.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit) & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(1, bits):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    position = np.zeros(x.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in x:
            position = position << 1 | (axis >> bit) & 1
    return position


def _curve_order(points: np.ndarray) -> np.ndarray:
    points = points[:, :62]
    bits = min(16, 62 // points.shape[1])
    low = points.min(axis=0)
    width = max(int((points.max(axis=0) - low).max()), 1)
    return np.argsort(hilbert_positions((points - low) * ((1 << bits) - 1) // width, bits), kind="stable")


def _pack(vectors: np.ndarray, parts: int) -> dict[str, bytes]:
    """A chunk of vectors (rows of whole steps) as sorted parts with boxes and sums per block."""
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    order = np.stack([_curve_order(points) for points in cut])
    points = np.take_along_axis(cut, order[:, :, None], axis=1)
    starts = np.arange(0, len(vectors), BLOCK)
    narrow = np.int16 if np.abs(points).max() < 1 << 15 else np.int32
    return {
        "rank": order.astype(np.uint16).tobytes(),
        "points": points.astype(narrow).tobytes(),
        "low": np.minimum.reduceat(points, starts, axis=1).tobytes(),
        "high": np.maximum.reduceat(points, starts, axis=1).tobytes(),
        "total": np.add.reduceat(points, starts, axis=1).tobytes(),
    }


PACKED = ["rank", "points", "low", "high", "total"]


def _chunks(vectors: DataFrame, vector: str, parts: int, size: int) -> DataFrame:
    """One row per chunk: the packed vectors, and every other column as a list."""
    others = [f for f in vectors.schema.fields if f.name != vector]
    most = max(1, min(CHUNK_ROWS, CHUNK_VALUES // size))

    def pack(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        values = rows.column(vector).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        packed = _pack(np.floor(values.astype(np.float64) * STEPS).astype(np.int64).reshape(-1, size), parts)
        lists = [
            pa.LargeListArray.from_arrays(pa.array([0, len(rows)], pa.int64()), pa.concat_arrays(rows.column(f.name).chunks)).cast(
                pa.list_(rows.schema.field(f.name).type)
            )
            for f in others
        ]
        return pa.RecordBatch.from_arrays(
            [*lists, *(pa.array([packed[name]], pa.binary()) for name in PACKED)],
            [*(f"list_{i}" for i in range(len(others))), *PACKED],
        )

    def apply(batches):
        held, count = [], 0
        for batch in batches:
            while len(batch):
                piece = batch.slice(0, most - count)
                held.append(piece)
                count += len(piece)
                batch = batch.slice(len(piece))
                if count == most:
                    yield pack(pa.Table.from_batches(held))
                    held, count = [], 0
        if held:
            yield pack(pa.Table.from_batches(held))

    lists = [T.StructField(f"list_{i}", T.ArrayType(f.dataType)) for i, f in enumerate(others)]
    return vectors.mapInArrow(apply, T.StructType([*lists, *(T.StructField(n, T.BinaryType()) for n in PACKED)]))


def _parts(chunk: dict, parts: int, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(rank, points, low, high, total) of each part of a chunk."""
    rank = np.frombuffer(chunk["rank"], np.uint16).reshape(parts, -1)
    width = len(chunk["points"]) // (rank.shape[1] * size)
    points = np.frombuffer(chunk["points"], f"i{width}").reshape(parts, -1, size // parts)
    boxes = [np.frombuffer(chunk[name], np.int64).reshape(parts, -1, size // parts) for name in PACKED[2:]]
    return zip(rank, points, *boxes)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries (columns) may be nearest to a point of each box (rows)."""
    low, high = low[:, None], high[:, None]
    least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=2)
    greatest = (np.maximum(np.abs(entries - low), np.abs(entries - high)) ** 2).sum(axis=2)
    return least <= greatest.min(axis=1, keepdims=True)


def nearest_entries(points: np.ndarray, short: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, ties to the lower one, and its squared distance.

    ``points`` are blocks of ``BLOCK`` rows, the last one may be shorter; ``short`` is a row per block.
    """
    n = len(points)
    blocks = np.concatenate([points, np.repeat(points[-1:], -n % BLOCK, axis=0)]).reshape(len(short), BLOCK, -1).astype(np.int64)
    count = short.sum(axis=1)
    listed = np.argsort(~short, axis=1, kind="stable")
    best = np.full(blocks.shape[:2], np.iinfo(np.int64).max)
    index = np.zeros(blocks.shape[:2], np.uint8)
    for turn in range(count.max()):
        open_ = np.flatnonzero(count > turn)
        entry = listed[open_, turn]
        distance = ((blocks[open_] - entries[entry][:, None]) ** 2).sum(axis=2)
        nearer = distance < best[open_]
        best[open_] = np.where(nearer, distance, best[open_])
        index[open_] = np.where(nearer, entry[:, None], index[open_])
    return index.reshape(-1)[:n], best.reshape(-1)[:n]


def _improve(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the points nearest to it."""
    parts, size = len(codebooks), codebooks.shape[0] * codebooks.shape[2]

    def sums(batches):
        for batch in batches:
            total, count = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
            for chunk in batch.to_pylist():
                for part, (_, points, low, high, block_total) in enumerate(_parts(chunk, parts, size)):
                    short = shortlists(low, high, codebooks[part])
                    sizes = np.full(len(short), BLOCK)
                    sizes[-1] = len(points) - BLOCK * (len(short) - 1)
                    single = short.sum(axis=1) == 1
                    entry = short[single].argmax(axis=1)
                    np.add.at(total[part], entry, block_total[single])
                    np.add.at(count[part], entry, sizes[single])
                    if not single.all():
                        rest = np.repeat(~single, sizes)
                        index, _ = nearest_entries(points[rest], short[~single], codebooks[part])
                        np.add.at(total[part], index, points[rest])
                        count[part] += np.bincount(index, minlength=len(codebooks[part]))
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "total"],
            )

    exact = lambda c: F.sum(c.cast("decimal(38,0)"))
    found = chunks.select(*PACKED).mapInArrow(sums, "part long, entry long, n long, total array<long>")
    found = found.groupBy("part", "entry").agg(
        exact(F.col("n")).alias("n"), F.array(*(exact(F.col("total")[i]) for i in range(codebooks.shape[2]))).alias("total")
    )
    better = codebooks.copy()
    for part, entry, n, total in found.collect():
        better[part, entry] = [int(x) // int(n) for x in total]
    return better


def _encode(chunks: DataFrame, codebooks: np.ndarray, others: Sequence[T.StructField]) -> DataFrame:
    parts, size = len(codebooks), codebooks.shape[0] * codebooks.shape[2]

    def apply(batches):
        for batch in batches:
            for row in range(len(batch)):
                chunk = {name: batch.column(name)[row].as_py() for name in PACKED}
                n = len(chunk["rank"]) // (2 * parts)
                codes, error = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
                for part, (rank, points, low, high, _) in enumerate(_parts(chunk, parts, size)):
                    codes[rank, part], distance = nearest_entries(points, shortlists(low, high, codebooks[part]), codebooks[part])
                    error[rank] += distance
                lists = [batch.column(f"list_{i}").slice(row, 1).flatten() for i in range(len(others))]
                yield pa.RecordBatch.from_arrays(
                    [*lists, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    [*(f.name for f in others), "code", "error"],
                )

    added = [T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
    return chunks.mapInArrow(apply, T.StructType([*others, *added]))


def finite(vector: str) -> Column:
    """True for vectors without null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) that they refer to.

    The codebooks start as the parts of the vectors with the ``entries`` smallest keys and are improved
    ``rounds`` times. The result has the input's columns but for the vector, with ``code`` (a byte per
    part) and ``error`` (squared distance to the entries, in steps); columns of these names are replaced.

    Vectors that are null or hold null or non-finite components are left out. A vector of another length
    than most, or with components so large that distances exceed 64 bits (beyond about 700,000 for 64
    components), stays with a null code and takes no part in the codebooks. Repeated rows count each.
    """
    vectors = vectors.select(*(c for c in vectors.columns if c not in ("code", "error"))).where(finite(vector))
    others = [f for f in vectors.schema.fields if f.name != vector]
    lengths = vectors.groupBy(F.size(vector).alias("size")).count().where("size > 0").orderBy(F.desc("count"), "size").first()
    uncoded = [F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")]
    if lengths is None:
        return vectors.drop(vector).select("*", *uncoded), np.zeros((parts, 0, 0), np.int64)
    size = lengths["size"]
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    largest = isqrt((1 << 61) // size) // STEPS
    fits = (F.size(vector) == size) & F.forall(vector, lambda x: F.abs(x) < largest)
    usable = vectors.where(fits)

    first = usable.where(F.col(key).isNotNull()).orderBy(key, vector).limit(entries)
    first = first.select(F.col(vector).cast("array<double>")).collect()
    start = np.floor(np.array([r[0] for r in first]).reshape(-1, size) * STEPS).astype(np.int64)
    codebooks = start.reshape(len(start), parts, size // parts).transpose(1, 0, 2)

    folder = scratch_root(vectors.sparkSession, "vector-blocks")
    _chunks(usable, vector, parts, size).write.parquet(folder)
    chunks = vectors.sparkSession.read.parquet(folder)
    for _ in range(rounds):
        codebooks = _improve(chunks, codebooks)
    coded = _encode(chunks, codebooks, others)
    return coded.unionByName(vectors.where(~fits).drop(vector).select("*", *uncoded)), codebooks
