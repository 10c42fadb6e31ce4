import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from strata.llm import jobs, vector_codes


def brute_force(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def assign():
        distance = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        code, _ = assign()
        for p in range(parts):
            for e in set(code[:, p]):
                mine = points[code[:, p] == e, p]
                books[p, e] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    code, error = assign()
    by_label = Counter()
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((i, bytes(c.tolist()).hex(), int(e), by_label[label], digest) for (i, _, label), c, e in zip(kept, code, error))


@pytest.mark.parametrize("count", [5, 900])
def test_codes_equal_brute_force(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    rows = [(int(i) - 7, rng.normal(i % 5, 0.3, 32).round(2).tolist(), int(i % 3) if i % 4 else None) for i in range(count)]
    rows += [(10_000 + i, rows[0][1], 1) for i in range(3)]  # copies, and rows that take no part
    rows += [(20_000, None, 1), (20_001, [None] * 32, 1), (20_002, [float("nan")] * 32, 1), (20_003, [float("-inf")] * 32, None)]
    rows.append((20_004, [10_000.5, -10_000.0] * 16, 2))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.compressed_vectors(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_other_columns_stay_and_odd_vectors_get_no_code(spark):
    rows = [(1, [0.5] * 16, "a", [1, None]), (2, [0.25] * 16, None, None), (3, [1.0], "c", [3]), (4, [1e300] * 16, "d", []), (5, [], "e", [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, points string, rank array<int>")
    coded, books = vector_codes.compress_vectors(vectors)
    assert coded.columns == ["vec_id", "points", "rank", "code", "error"]
    found = {r.vec_id: tuple(r)[1:] for r in coded.collect()}
    assert found == {
        1: ("a", [1, None], bytearray(16), 0), 2: (None, None, bytearray([1] * 16), 0), 3: ("c", [3], None, None), 4: ("d", [], None, None), 5: ("e", [], None, None)
    }
    assert books.shape == (16, 2, 1)
    coded, books = vector_codes.compress_vectors(vectors.limit(0))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="17 components"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.0] * 17)], "vec_id long, embedding array<double>"))


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours_in_turn(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    position = vector_codes.hilbert_positions(cells, bits)
    assert sorted(position) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-50, 50, (vector_codes.BLOCK * 2 + 9, 3)), rng.integers(-50, 50, (20, 3))
    points = points[np.argsort(points[:, 0])]
    starts = np.arange(0, len(points), vector_codes.BLOCK)
    short = vector_codes.shortlists(np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts), entries)
    index, distance = vector_codes.nearest_entries(points, short, entries)
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
