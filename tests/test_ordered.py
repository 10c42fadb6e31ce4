"""Ordered scans agree with brute-force per-key computations, whatever the slicing."""

import random

import pandas as pd
import pytest

from pyspark.sql import functions as F

from strata.operators import ordered


def _events(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about half of the rows, so it spans several slices.
        k = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 30):02d}"
        city = rnd.choice(["a", "b", None, "A"])
        rows.append((k, rnd.randint(0, 50), f"e{i:04d}", city))
    return rows


def _brute_islands(rows):
    df = pd.DataFrame(rows, columns=["k", "t", "id", "city"]).sort_values(["k", "t", "id"])
    out = {}
    for k, g in df.groupby("k", sort=False):
        prev, island = object(), 0
        first = True
        for r in g.itertuples():
            start = first or not (r.city == prev or (r.city is None and prev is None))
            island += int(start)
            out[r.id] = (int(start), island, None if first else prev)
            prev, first = r.city, False
    return out


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_islands_match_brute_force(spark, parts):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, t int, id string, city string")
    got = ordered.islands(df, "k", ["t", "id"], ["city"], partitions=parts).collect()
    want = _brute_islands(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.version_start, r.island, r.previous_city) == want[r.id], r


@pytest.mark.parametrize("parts", [1, 5])
def test_dense_keys_and_next(spark, parts):
    rows = _events(200, seed=3)
    df = spark.createDataFrame(rows, "k string, t int, id string, city string")
    got = ordered.with_next(df, "k", ["t", "id"], "t", "next_t", number="n", offset=10, partitions=parts)
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "city"]).sort_values(["k", "t", "id"]).reset_index(drop=True)
    pdf["n"] = range(11, 11 + len(pdf))
    pdf["next_t"] = pdf.groupby("k")["t"].shift(-1)
    want = {r.id: (r.n, None if pd.isna(r.next_t) else int(r.next_t)) for r in pdf.itertuples()}
    for r in got.collect():
        assert (r.n, r.next_t) == want[r.id]


def test_as_of_join(spark):
    versions = spark.createDataFrame(
        [("p", 1, 10, 20), ("p", 2, 20, 20), ("p", 3, 20, None), ("q", 4, 5, 8), ("q", 5, 12, None)],
        "k string, key int, vf int, vt int",
    )
    events = spark.createDataFrame(
        [("e1", "p", 9), ("e2", "p", 10), ("e3", "p", 19), ("e4", "p", 20), ("e5", "p", 99),
         ("e6", "q", 5), ("e7", "q", 8), ("e8", "q", 12), ("e9", "r", 50), ("e10", "q", 4)],
        "id string, k string, d int",
    )
    for parts in (1, 4):
        got = ordered.as_of_join(events, versions, "k", "d", "vf", "vt", "key", ["key"], partitions=parts)
        assert {(r.id, r.key) for r in got.collect()} == {
            ("e2", 1), ("e3", 1), ("e4", 3), ("e5", 3), ("e6", 4), ("e8", 5)
        }


def test_rank_select(spark):
    counts = spark.createDataFrame(
        [("w", 1, 1), ("w", 2, 1), ("w", 3, 1), ("w", 10, 1), ("x", 5, 3), ("x", 7, 1)],
        "g string, v int, c long",
    )
    ranks = spark.createDataFrame([("w", 2), ("x", 2), ("x", 4)], "g string, r long")
    for parts in (1, 2, 3):
        got = {(r.g, r.r): r.v for r in ordered.rank_select(counts, "g", "v", "c", ranks, "r", partitions=parts).collect()}
        assert got == {("w", 2): 2, ("x", 2): 5, ("x", 4): 7}


def test_dense_keys_do_not_depend_on_slices_or_input_order(spark):
    rows = _events(120, seed=11)
    df = spark.createDataFrame(rows, "k string, t int, id string, city string")
    order = ["k", "t", "id"]
    a = {r.id: r.n for r in ordered.dense_keys(df, order, "n", offset=5, partitions=4).collect()}
    b = {r.id: r.n for r in ordered.dense_keys(df.orderBy(F.desc("id")), order, "n", offset=5, partitions=1).collect()}
    assert a == b and sorted(a.values()) == list(range(6, 6 + len(rows)))


def test_copies_split_across_slices_keep_results(spark):
    # 600 identical events of one key, plus a few others: equal sort keys spread over slices.
    rows = [("hot", 5, "e", "a")] * 600 + [("hot", 7, "f", "b"), ("cold", 1, "g", "a")]
    df = spark.createDataFrame(rows, "k string, t int, id string, city string")
    got = ordered.islands(df, "k", ["t", "id"], ["city"], partitions=6).collect()
    hot = [r for r in got if r.k == "hot"]
    assert sum(r.version_start for r in hot) == 2
    assert sorted({r.island for r in hot if r.id == "e"}) == [1]
    assert [r.island for r in hot if r.id == "f"] == [2]
    versions = spark.createDataFrame([("hot", 1, 0, None)], "k string, key int, vf int, vt int")
    events = spark.createDataFrame([(f"x{i}", "hot", 5) for i in range(600)], "id string, k string, d int")
    joined = ordered.as_of_join(events, versions, "k", "d", "vf", "vt", "key", ["key"], partitions=6)
    assert joined.count() == 600 and {r.key for r in joined.collect()} == {1}
