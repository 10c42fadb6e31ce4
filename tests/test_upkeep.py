"""Customer history that grows by loads and keeps its keys, against plain Python.

All rows here are made up for the test.
"""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from strata.plans import history, merge, upkeep
from strata.sources.catalog import TableStore

DIM = ("gold", "dim_customers")
ORDERS = "order_id string, customer_id string, order_purchase_timestamp timestamp"
CUSTOMERS = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
PLACES = [("1", "alpha", "A"), ("2", "alpha", "A"), (None, "beta", "B"), ("3", None, "B")]


def made_up_orders(seed, count=60):
    rnd = random.Random(seed)
    orders = [(f"o{i:03}", f"c{i}", dt.datetime(2023, 1, 1 + rnd.randint(0, 27), rnd.randint(0, 23))) for i in range(count)]
    people = [(f"c{i}", f"p{min(rnd.randint(0, 8), 5)}", *rnd.choice(PLACES)) for i in range(count)]
    return orders, people


def versions(orders, people):
    """(person, zip, city, state, valid_from, valid_to) in version order, for all orders."""
    home = {c: rest for c, *rest in people}
    text = lambda v: (v is not None, v or "")
    events = sorted(((*home[c], t, o) for o, c, t in orders), key=lambda e: (e[0], e[4], e[5]))
    out = []
    for _, mine in groupby(events, key=lambda e: e[0]):
        mine, found, island, city = list(mine), {}, 0, object()
        for e in mine:
            island, city = island + (e[2] != city), e[2]
            found.setdefault((island, e[1], text(e[2]), e[3]), e)
        firsts = list(found.values())
        ends = [e[4].date() for e in firsts[1:]] + [None]
        out += [(*e[:4], e[4].date(), end) for e, end in zip(firsts, ends)]
    return out


def identities(rows):
    """Each version with its rank among those that agree in person, address and first day."""
    seen = {}
    for r in rows:
        seen[r[:5]] = seen.get(r[:5], 0) + 1
        yield (*r[:5], seen[r[:5]]), r


@pytest.mark.parametrize("seed", [1, 2])
def test_loads_equal_a_rebuild_and_keep_keys(spark, tmp_root, seed):
    orders, people = made_up_orders(seed)
    customers = spark.createDataFrame(people, CUSTOMERS)
    loads = [orders[::3], orders[1::3], orders[2::3]]  # later loads bring earlier purchases too
    store, keys, so_far = TableStore(spark, tmp_root), {}, []
    for number, load in enumerate(loads):
        so_far += load
        want = []
        for version, row in identities(versions(so_far, people)):
            keys.setdefault(version, len(keys) + 1)
            want.append((keys[version], *row, row[-1] is None))
        for _ in range(2):  # repeating a load changes nothing
            dim = upkeep.load_orders(store, *DIM, f"load {number}", spark.createDataFrame(load, ORDERS), customers)
            assert sorted(map(tuple, dim.collect())) == sorted(want)


def test_a_load_reads_its_orders_once(spark, tmp_root):
    orders, people = made_up_orders(3)
    read = spark.sparkContext.accumulator(0)

    def counted(order_id):
        read.add(1)
        return order_id

    rows = spark.createDataFrame(orders, ORDERS).withColumn("order_id", F.udf(counted, "string")("order_id"))
    upkeep.load_orders(TableStore(spark, tmp_root), *DIM, "load", rows, spark.createDataFrame(people, CUSTOMERS))
    assert read.value == len(orders)


def test_rebuild_keeps_merged_changes_and_keys(spark, tmp_root):
    day = lambda d: dt.date(2023, 1, d)
    orders = [("o1", "c1", dt.datetime(2023, 1, 2)), ("o2", "c2", dt.datetime(2023, 1, 3)), ("o3", "c3", dt.datetime(2023, 1, 20))]
    people = [("c1", "p", "1", "alpha", "A"), ("c2", "q", "1", "alpha", "A"), ("c3", "p", "9", "delta", "D")]
    customers, store = spark.createDataFrame(people, CUSTOMERS), TableStore(spark, tmp_root)
    early, every = (spark.createDataFrame(o, ORDERS) for o in (orders[:2], orders))
    merge.publish_versions(store, *DIM, history.rebuild_dim_customers(early, customers))
    changes = [(1, "p", "2", "beta", "B", day(10)), (1, "new", "5", "eta", "E", day(11)), (2, "p", "9", "delta", "D", day(15)), (3, "q", "x", "y", "z", None)]
    before = sorted(map(tuple, merge.apply_batches(store, *DIM, spark.createDataFrame(changes, merge.BATCH_SCHEMA)).collect()))
    assert sorted(map(tuple, upkeep.rebuild_with_changes(store, *DIM, early, customers).collect())) == before

    people.append(("c4", "p", "1", "alpha", "A"))
    orders.append(("o4", "c4", dt.datetime(2023, 1, 12)))
    rebuilt = upkeep.rebuild_with_changes(store, *DIM, spark.createDataFrame(orders, ORDERS), spark.createDataFrame(people, CUSTOMERS))
    assert sorted(map(tuple, rebuilt.collect())) == [
        (1, "p", "1", "alpha", "A", day(2), day(10), False), (2, "q", "1", "alpha", "A", day(3), None, True),
        (3, "new", "5", "eta", "E", day(11), None, True), (4, "p", "2", "beta", "B", day(10), day(15), False),
        (5, "p", "9", "delta", "D", day(15), None, True),
    ]
