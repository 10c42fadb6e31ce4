"""Facts and reports over them, against plain Python loops over the clean tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.jobs import facts, history, merges, reports
from strata.plans import gold, silver
from strata.plans import history as histories
from tests.sqlcheck import bag

NAMES = {"orders": "shop_orders", "customers": "shop_customers", "items": "shop_order_items", "payments": "shop_order_payments", "products": "shop_products"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    raw = {k: spark.read.parquet(f"{folder}/{v}.parquet") for k, v in NAMES.items()}
    orders, customers = silver.clean_orders(raw["orders"]), silver.clean_customers(raw["customers"])
    tables = {
        "orders": orders, "customers": customers, "items": silver.clean_order_items(raw["items"]), "every": silver.typed_orders(raw["orders"]),
        "payments": silver.clean_order_payments(raw["payments"], orders), "products": silver.clean_products(raw["products"]),
        "dim": histories.rebuild_dim_customers(orders, customers), "paid": raw["payments"],
    }
    return {"folder": folder, **{k: df.collect() for k, df in tables.items()}}


def grouped(rows, key):
    found = defaultdict(list)
    for r in rows:
        if r[key] is not None:
            found[r[key]].append(r)
    return found


def valid_keys(dim, person, day):
    """Keys of the person's versions valid on a day."""
    versions = dim.get(person, []) if day else []
    return [v.customer_key for v in versions if v.valid_from <= day and (v.valid_to is None or day < v.valid_to)]


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def sold(shop, dim_rows):
    """(order, person, item, purchase date, customer key, installments) of every fact row."""
    customers, dim, items = grouped(shop["customers"], "customer_id"), grouped(dim_rows, "customer_unique_id"), grouped(shop["items"], "order_id")
    products, paid = Counter(p.product_id for p in shop["products"]), grouped(shop["payments"], "order_id")
    for o in shop["orders"]:
        day = o.order_purchase_timestamp and o.order_purchase_timestamp.date()
        for c in customers.get(o.customer_id, []):
            for key in valid_keys(dim, c.customer_unique_id, day):
                for i in items.get(o.order_id, []) if o.order_id in paid else []:
                    for _ in range(products[i.product_id]):
                        yield o, c.customer_unique_id, i, day, key, total(p.payment_installments for p in paid[o.order_id])


def fact(shop, dim_rows):
    rows = list(sold(shop, dim_rows))
    per_order, per_product = defaultdict(list), defaultdict(list)
    for o, _, i, *_ in rows:
        per_order[o.order_id].append(i)
        per_product[o.order_id, i.product_id].append(i)
    out = []
    for o, _, i, day, key, installments in rows:
        same, whole = per_product[o.order_id, i.product_id], per_order[o.order_id]
        price, freight = total(x.price for x in whole), total(x.freight_value for x in whole)
        fact_id = None if i.order_item_id is None else f"{o.order_id}-{i.order_item_id}"
        both = None if price is None or freight is None else price + freight
        out.append((
            fact_id, o.order_id, i.order_item_id, key, i.product_id, o.order_status, day, o.order_delivered_customer_date.date(), installments,
            i.freight_value, i.price, len(same), total(x.price for x in same), price, freight, both,
        ))
    return out


def test_fact_sales_and_date_range(spark, shop):
    want = fact(shop, shop["dim"])
    assert want
    assert bag(map(tuple, facts.fact_sales(spark, shop["folder"]).collect())) == bag(want)
    start, end = dt.date(2022, 3, 1), dt.date(2022, 5, 31)
    ranged = facts.fact_sales_date_range(spark, shop["folder"], start, end)
    assert bag(map(tuple, ranged.collect())) == bag(r for r in want if start <= r[6] <= end)


def test_point_in_time_join(spark, shop):
    customers, dim, want = grouped(shop["customers"], "customer_id"), grouped(shop["dim"], "customer_unique_id"), []
    for o in shop["orders"]:
        day = o.order_purchase_timestamp and o.order_purchase_timestamp.date()
        for c in customers.get(o.customer_id, []):
            want += [(o.order_id, c.customer_unique_id, day, key) for key in valid_keys(dim, c.customer_unique_id, day)]
    assert bag(map(tuple, history.point_in_time_join(spark, shop["folder"]).collect())) == bag(want)


def test_refreshed_fact_equals_one_computed_anew(spark, shop):
    got = facts.fact_sales_refresh_after_merge(spark, shop["folder"])
    store, _ = merges._start(spark, shop["folder"], "late_changes")
    late = spark.read.parquet(f"{shop['folder']}/customer_late_changes.parquet")
    merged = merges.merge.apply_batches(store, *merges.DIM, late).collect()
    want = fact(shop, merged)
    assert bag(map(tuple, got.collect())) == bag(want)
    assert bag(want) != bag(fact(shop, shop["dim"])) or shop["folder"].endswith("odd")


def test_fact_refunds(spark, shop):
    customers, dim, items = grouped(shop["customers"], "customer_id"), grouped(shop["dim"], "customer_unique_id"), grouped(shop["items"], "order_id")
    delivered, paid, want = {o.order_id for o in shop["orders"]}, {p.order_id for p in shop["paid"]}, []
    for o in shop["every"]:
        if o.order_status not in ("canceled", "unavailable") or o.order_id in delivered or o.order_id not in paid:
            continue
        day = o.order_purchase_timestamp and o.order_purchase_timestamp.date()
        for person in [c.customer_unique_id for c in customers.get(o.customer_id, [])] or [None]:
            for key in valid_keys(dim, person, day) or [None]:
                for i in items.get(o.order_id, []):
                    refund = None if i.price is None or i.freight_value is None else i.price + i.freight_value
                    want.append((f"{o.order_id}-{i.order_item_id}", o.order_id, i.order_item_id, key, i.product_id, o.order_status, day, i.price, i.freight_value, refund))
    assert want and bag(map(tuple, facts.fact_refunds(spark, shop["folder"]).collect())) == bag(want)


def test_reports_over_sold_items(spark, shop):
    city, category = {v.customer_key: v.customer_city for v in shop["dim"]}, defaultdict(list)
    for p in shop["products"]:
        category[p.product_id].append(p.product_category_name)
    by_city, by_category, pairs, held = defaultdict(list), defaultdict(list), Counter(), defaultdict(set)
    for o, _, i, day, key, _ in sold(shop, shop["dim"]):
        by_city[day.replace(day=1), city[key]].append(i.price)
        held[o.order_id].add(i.product_id)
        for name in category[i.product_id]:
            by_category[day.replace(day=1), name].append((i.price, o.order_id))
    want = [(*k, total(v), len(v)) for k, v in by_city.items()]
    assert bag(map(tuple, reports.monthly_revenue_by_city(spark, shop["folder"]).collect())) == bag(want)
    want = [(*k, total(p for p, _ in v), len(v), len({o for _, o in v})) for k, v in by_category.items()]
    assert bag(map(tuple, reports.sales_by_category_month(spark, shop["folder"]).collect())) == bag(want)

    single = Counter(p for products in held.values() for p in products)
    for products in held.values():
        pairs.update((a, b) for a in products for b in products if a < b)
    want = [(a, b, n, single[a], single[b], n * len(held) / (single[a] * single[b])) for (a, b), n in pairs.items()]
    assert bag(map(tuple, reports.products_bought_together(spark, shop["folder"]).collect())) == bag(want)


def test_items_that_differ_from_the_fact(spark, shop):
    in_items, in_fact = Counter(i.order_id for i in shop["items"] if i.order_id is not None), Counter(o.order_id for o, *_ in sold(shop, shop["dim"]))
    want = [(k, n, in_fact[k]) for k, n in in_items.items() if n != in_fact[k]]
    assert bag(map(tuple, facts.reconcile_by_key(spark, shop["folder"]).collect())) == bag(want)


def test_late_deliveries(spark, shop):
    customers, dim, late = grouped(shop["customers"], "customer_id"), grouped(shop["dim"], "customer_unique_id"), defaultdict(list)
    state = {v.customer_key: v.customer_state for v in shop["dim"]}
    for o in shop["orders"]:
        day = o.order_purchase_timestamp and o.order_purchase_timestamp.date()
        for c in customers.get(o.customer_id, []) if o.order_estimated_delivery_date else []:
            for key in valid_keys(dim, c.customer_unique_id, day):
                late[state[key]].append(o.order_delivered_customer_date.date() > o.order_estimated_delivery_date.date())
    want = [(k, len(v), sum(v), sum(v) / len(v)) for k, v in late.items()]
    assert bag(map(tuple, reports.late_delivery_rate_by_state(spark, shop["folder"]).collect())) == bag(want)


def test_staged_rows_that_make_their_batch_fail(spark, shop):
    """Batches are applied here one row at a time, in memory."""
    changes = spark.read.parquet(f"{shop['folder']}/customer_change_batches.parquet").collect()
    current = {v.customer_unique_id: ((v.customer_zip_code_prefix, v.customer_city, v.customer_state), v.valid_from) for v in shop["dim"] if v.is_current}
    want = []
    for batch in sorted({r.batch_id for r in changes}):
        rows = [r for r in changes if r.batch_id == batch]
        times, bad = Counter(r.customer_unique_id for r in rows), []
        for r in rows:
            address, start = current.get(r.customer_unique_id, (None, None))
            moved = address is not None and address != tuple(r[2:5])
            reason = (
                "null_person" if r.customer_unique_id is None else "null_date" if r.change_date is None
                else "repeated_person" if times[r.customer_unique_id] > 1 else "backdated" if moved and r.change_date < start else None
            )
            bad += [(*r, reason)] if reason else []
        want += bad
        for r in rows if not bad else []:
            if current.get(r.customer_unique_id, (None,))[0] != tuple(r[2:5]):
                current[r.customer_unique_id] = tuple(r[2:5]), r.change_date
    assert want and bag(map(tuple, merges.staged_change_rejects(spark, shop["folder"]).collect())) == bag(want)



def test_item_measures_need_few_shuffles(spark):
    rows = spark.createDataFrame([("o", "p", 1, 2), ("o", "p", 3, None), ("o", "q", None, 4), ("r", "p", None, None)], "order_id string, product_id string, price int, freight_value int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        measured = gold.item_measures(rows.select("order_id", "product_id", *[F.col(c).cast("decimal(38,9)").alias(c) for c in ("price", "freight_value")]))
        plan = measured._jdf.queryExecution().executedPlan().toString()
        got = measured.select("order_id", "product_id", "order_product_qty", "order_product_total_sale", "order_products_total_sale", "order_freight_value").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") <= 4  # rows twice, and each of the two aggregations
    assert bag(map(tuple, got)) == bag([("o", "p", 2, 4, 4, 6), ("o", "p", 2, 4, 4, 6), ("o", "q", 1, None, 4, 6), ("r", "p", 1, None, None, None)])


def test_measures_leave_rows_joined_by_order_where_they_are(spark):
    items = spark.range(50).selectExpr("cast(id % 7 as string) order_id", "cast(id % 3 as string) product_id", "cast(id as decimal(38,9)) price", "cast(1 as decimal(38,9)) freight_value")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = gold.item_measures(items.join(items.select("order_id").distinct(), "order_id"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange") == 2  # both sides of the join


def test_orders_joined_to_customers_once_find_the_same_versions(spark):
    orders = spark.range(6).selectExpr("cast(id as string) order_id", "cast(id % 3 as string) customer_id", "timestamp'2024-01-05 00:00:00' order_purchase_timestamp")
    customers = spark.createDataFrame([("0", "p", "1", "x", "SP"), ("1", "q", "1", "x", "SP"), ("1", "p", "1", "x", "SP")], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    dim = histories.rebuild_dim_customers(orders, customers)
    found = histories.resolve_versions(histories.order_customers(orders, customers), None, dim).collect()
    assert len(found) == 6 and bag(map(tuple, found)) == bag(map(tuple, histories.resolve_versions(orders, customers, dim).collect()))
