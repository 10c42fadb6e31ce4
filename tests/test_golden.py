"""A hand-checked warehouse: clean tables, customer history, fact and one change batch.

All rows here are made up for the test. They cover the regressions a history-based star schema
is prone to: versions dated by the latest order (earlier orders vanish from the fact), history
collapsed to one row per person, several payments multiplying item rows, and an unbracketed
validity test letting any order match the open version.
"""

import datetime as dt
from decimal import Decimal

import pytest

from strata.operators.quality import count_diff, multi_valued
from strata.plans import gold, history, merge, silver
from strata.sources.catalog import TableStore

D = dt.date

ORDERS = [
    ("o1", "c1", "delivered", "2018-01-05 10:00:00", None, "2018-01-10 12:00:00", "2018-01-20 00:00:00"),
    ("o2", "c2", "delivered", "2018-02-01 09:00:00", None, "2018-02-06 12:00:00", "2018-02-20 00:00:00"),
    ("o3", "c3", "delivered", "2018-03-01 08:00:00", None, "2018-03-04 12:00:00", "2018-03-20 00:00:00"),
    ("o4", "c4", "delivered", "2018-04-01 08:00:00", None, "2018-04-09 12:00:00", None),
    ("o5", "c5", "canceled", "2018-01-07 11:00:00", None, "2018-01-12 12:00:00", "2018-01-20 00:00:00"),
    ("o6", "c6", "delivered", "2018-01-08 11:00:00", None, "not-a-date", "2018-01-20 00:00:00"),
    ("o7", "c7", "delivered", "2018-01-09 11:00:00", None, "2018-01-15 12:00:00", "2018-01-20 00:00:00"),
]
CUSTOMERS = [
    ("c1", "u1", "01001", "alpha", "AA"), ("c2", "u1", "01001", "alpha", "AA"),
    ("c3", "u1", "02002", "beta", "BB"), ("c4", "u1", "01001", "alpha", "AA"),
    ("c5", "u2", "03003", "gamma", "CC"), ("c6", "u2", "03003", "gamma", "CC"),
    ("c7", "u3", "04004", "delta", "DD"),
]
PRODUCTS = [
    ("p1", "toys", "1", "100", "10", "10", "10"), ("p2", "", "1", "", "20", "20", "20"),
    ("p3", "books", "1", "300", "30", "abc", "30"), ("p4", "books", "1", "900", "NA", "50", ""),
]
ITEMS = [
    ("o1", "1", "p1", "s", "2018-01-07 00:00:00", "10.00", "1.00"),
    ("o1", "2", "p1", "s", "2018-01-07 00:00:00", "10.00", "1.00"),
    ("o1", "3", "p2", "s", "2018-01-07 00:00:00", "5.50", "2.00"),
    ("o2", "1", "p3", "s", "2018-02-03 00:00:00", "20.00", "3.00"),
    ("o2", "2", "p9", "s", "2018-02-03 00:00:00", "99.00", "9.00"),
    ("o3", "1", "p1", "s", "2018-03-03 00:00:00", "12.00", "1.50"),
    ("o4", "1", "p4", "s", "2018-04-03 00:00:00", "abc", "4.00"),
    ("o5", "1", "p1", "s", "2018-01-09 00:00:00", "10.00", "1.00"),
    ("o7", "1", "p2", "s", "2018-01-11 00:00:00", "7.00", "1.00"),
]
PAYMENTS = [
    ("o1", "1", "credit_card", "3", "20.00"), ("o1", "2", "voucher", "1", "9.50"),
    ("o2", "1", "credit_card", "2", "131.00"), ("o3", "1", "voucher", "1", "13.50"),
    ("o4", "1", "credit_card", "x", "4.00"), ("o5", "1", "credit_card", "1", "11.00"),
]

S = "string"
SCHEMAS = {
    "orders": ", ".join(f"{c} {S}" for c in silver.ORDER_COLUMNS),
    "customers": ", ".join(f"{c} {S}" for c in silver.CUSTOMER_COLUMNS),
    "products": "product_id string, product_category_name string, product_photos_qty string, "
    "product_weight_g string, product_length_cm string, product_height_cm string, product_width_cm string",
    "items": "order_id string, order_item_id string, product_id string, seller_id string, "
    "shipping_limit_date string, price string, freight_value string",
    "payments": ", ".join(f"{c} {S}" for c in silver.PAYMENT_COLUMNS),
}


@pytest.fixture(scope="module")
def built(spark):
    raw = {
        "orders": spark.createDataFrame(ORDERS, SCHEMAS["orders"]),
        "customers": spark.createDataFrame(CUSTOMERS, SCHEMAS["customers"]),
        "products": spark.createDataFrame(PRODUCTS, SCHEMAS["products"]),
        "items": spark.createDataFrame(ITEMS, SCHEMAS["items"]),
        "payments": spark.createDataFrame(PAYMENTS, SCHEMAS["payments"]),
    }
    co = silver.clean_orders(raw["orders"])
    cc = silver.clean_customers(raw["customers"])
    cp = silver.clean_order_payments(raw["payments"], co)
    pr = silver.clean_products(raw["products"])
    it = silver.clean_order_items(raw["items"])
    dim = history.rebuild_dim_customers(co, cc, partitions=3).checkpoint()
    fact = gold.fact_sales(co, cc, dim, it, gold.dim_products(pr), cp, partitions=3).checkpoint()
    return dict(raw=raw, co=co, cc=cc, cp=cp, pr=pr, it=it, dim=dim, fact=fact)


def test_clean_counts_and_imputation(built):
    assert built["co"].count() == 5
    assert built["cp"].count() == 5
    assert built["it"].count() == 9
    assert built["cc"].count() == 7
    prods = {r.product_id: r for r in built["pr"].collect()}
    assert prods["p2"].product_category_name == "unknown"
    assert prods["p2"].product_weight_g == Decimal("300")
    assert prods["p3"].product_height_cm == Decimal("20")
    assert prods["p4"].product_length_cm == Decimal("20") and prods["p4"].product_width_cm == Decimal("20")


def test_customer_history(built):
    rows = sorted(tuple(r) for r in built["dim"].collect())
    assert rows == [
        (1, "u1", "01001", "alpha", "AA", D(2018, 1, 5), D(2018, 3, 1), False),
        (2, "u1", "02002", "beta", "BB", D(2018, 3, 1), D(2018, 4, 1), False),
        (3, "u1", "01001", "alpha", "AA", D(2018, 4, 1), None, True),
        (4, "u3", "04004", "delta", "DD", D(2018, 1, 9), None, True),
    ]


def test_fact_measures(built):
    got = {
        r.fact_id: (r.customer_key, r.total_payment_installments, r.order_product_qty, r.order_product_total_sale,
                    r.order_products_total_sale, r.order_freight_value, r.order_total_sale)
        for r in built["fact"].collect()
    }
    dec = lambda x: None if x is None else Decimal(x)
    assert got == {
        "o1-1": (1, 4, 2, dec("20"), dec("25.5"), dec("4"), dec("29.5")),
        "o1-2": (1, 4, 2, dec("20"), dec("25.5"), dec("4"), dec("29.5")),
        "o1-3": (1, 4, 1, dec("5.5"), dec("25.5"), dec("4"), dec("29.5")),
        "o2-1": (1, 2, 1, dec("20"), dec("20"), dec("3"), dec("23")),
        "o3-1": (2, 1, 1, dec("12"), dec("12"), dec("1.5"), dec("13.5")),
        "o4-1": (3, None, 1, None, None, dec("4"), None),
    }


def test_reconcile_and_multi_valued(built):
    diff = {tuple(r) for r in count_diff(built["it"], built["fact"], "order_id", "item_rows", "fact_rows").collect()}
    assert diff == {("o2", 2, 1), ("o5", 1, 0), ("o7", 1, 0)}
    multi = {tuple(r) for r in multi_valued(built["cc"], "customer_unique_id", "customer_city", "n").collect()}
    assert multi == {("u1", 2)}


CHANGE = "customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, change_date date"


def _store_with_dim(spark, built, tmp_root):
    store = TableStore(spark, tmp_root)
    store.overwrite(built["dim"], "gold", "dim_customers")
    return store


def test_change_batch_and_replay(spark, built, tmp_root):
    store = _store_with_dim(spark, built, tmp_root)
    batch = spark.createDataFrame(
        [("u1", "05005", "epsilon", "EE", D(2018, 6, 1)), ("u3", "04004", "delta", "DD", D(2018, 6, 1)),
         ("u4", "06006", "zeta", "FF", D(2018, 6, 2))], CHANGE,
    )
    merge.apply_batch(store, "gold", "dim_customers", batch)
    after = sorted(tuple(r) for r in store.read("gold", "dim_customers").collect())
    assert after == [
        (1, "u1", "01001", "alpha", "AA", D(2018, 1, 5), D(2018, 3, 1), False),
        (2, "u1", "02002", "beta", "BB", D(2018, 3, 1), D(2018, 4, 1), False),
        (3, "u1", "01001", "alpha", "AA", D(2018, 4, 1), D(2018, 6, 1), False),
        (4, "u3", "04004", "delta", "DD", D(2018, 1, 9), None, True),
        (5, "u4", "06006", "zeta", "FF", D(2018, 6, 2), None, True),
        (6, "u1", "05005", "epsilon", "EE", D(2018, 6, 1), None, True),
    ]
    merge.apply_batch(store, "gold", "dim_customers", batch)
    assert sorted(tuple(r) for r in store.read("gold", "dim_customers").collect()) == after


@pytest.mark.parametrize(
    "rows",
    [
        [("u1", "05005", "epsilon", "EE", D(2018, 6, 1)), ("u1", "06006", "zeta", "FF", D(2018, 6, 1))],
        [(None, "05005", "epsilon", "EE", D(2018, 6, 1))],
        [("u1", "05005", "epsilon", "EE", None)],
        [("u1", "05005", "epsilon", "EE", D(2018, 3, 1))],
    ],
    ids=["repeated_person", "null_person", "null_date", "back_dated"],
)
def test_rejected_batch_changes_nothing(spark, built, tmp_root, rows):
    store = _store_with_dim(spark, built, tmp_root)
    before = sorted(tuple(r) for r in store.read("gold", "dim_customers").collect())
    with pytest.raises(merge.BatchRejected):
        merge.apply_batch(store, "gold", "dim_customers", spark.createDataFrame(rows, CHANGE))
    assert sorted(tuple(r) for r in store.read("gold", "dim_customers").collect()) == before


def _merged(spark, root, dim, batch):
    store = TableStore(spark, root)
    store.overwrite(spark.createDataFrame(dim, history.DIM_SCHEMA), "gold", "dim_customers")
    done = merge.apply_batch(store, "gold", "dim_customers", spark.createDataFrame(batch, CHANGE))
    return sorted(tuple(r) for r in store.read("gold", "dim_customers").collect()), done["counts"]


def test_null_to_value_is_a_change(spark, tmp_root):
    start, day = D(2020, 1, 1), D(2020, 2, 1)
    rows, counts = _merged(spark, tmp_root, [(1, "p", None, "x", "S", start, None, True)], [("p", "11111", "x", "S", day)])
    assert counts["changed"] == 1
    assert rows == [(1, "p", None, "x", "S", start, day, False), (2, "p", "11111", "x", "S", day, None, True)]


def test_first_batch_into_empty_dimension_starts_keys_at_one(spark, tmp_root):
    rows, _ = _merged(spark, tmp_root, [], [("b", "1", "x", "S", D(2020, 1, 1)), ("a", "2", "y", "S", D(2020, 1, 1))])
    assert [r[:2] for r in rows] == [(1, "a"), (2, "b")]
