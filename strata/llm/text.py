"""Text columns as byte arrays, hashes of spans of them, and columns computed from whole texts.

The scoring operators never build a Python string per document: an Arrow text column already is
one byte buffer with offsets, and numpy works on slices of it. A slice holds whole documents and
about ``SLICE_BYTES`` bytes, or one document that is longer, so memory stays bounded however many
rows a batch has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1_000_000

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for runs of whole documents; document i is offsets[i]:offsets[i+1].
    A null text counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    _, where, content = texts.buffers()
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    if n:
        steps[0] = 1
    return np.cumprod(steps)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end], equal for equal bytes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=total[1:])
    inverse = _powers(_INVERSE, len(data) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True; a run never crosses a document's border."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: list[T.StructField],
    compute: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
) -> DataFrame:
    """Append columns that ``compute(bytes, offsets)`` derives from whole texts.

    All other columns pass through; an existing column with the name of a new one is replaced.
    """
    names = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in names]

    def apply(batches):
        for batch in batches:
            parts = [compute(*piece) for piece in text_slices(batch.column(text))]
            new = [np.concatenate([p[i] for p in parts]) for i in range(len(fields))] if parts else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *map(pa.array, new)],
                [*(f.name for f in kept), *(f.name for f in fields)],
            )
        pa.default_memory_pool().release_unused()  # workers wait for later tasks, without these texts

    return df.mapInArrow(apply, T.StructType([*kept, *fields]))
