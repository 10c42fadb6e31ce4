"""Clean tables and the customer dimension agree with their reference SQL."""

import os

import pytest

from strata.plans import history, silver
from tests.sqlcheck import assert_same


def _folders(data_dir):
    # The odd folder holds nulls, repeated rows and repeated keys.
    return [os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    read = lambda t: spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
    co = silver.clean_orders(read("shop_orders"))
    cc = silver.clean_customers(read("shop_customers"))
    cp = silver.clean_order_payments(read("shop_order_payments"), co)
    pr = silver.clean_products(read("shop_products"))
    it = silver.clean_order_items(read("shop_order_items"))
    dim = history.rebuild_dim_customers(co, cc).checkpoint()
    return dict(folder=folder, read=read, co=co, cc=cc, cp=cp, pr=pr, it=it, dim=dim)


def test_clean_tables(tables):
    f = tables["folder"]
    assert_same(tables["co"], f, silver.CLEAN_ORDERS_SQL)
    assert_same(tables["cc"], f, silver.CLEAN_CUSTOMERS_SQL)
    assert_same(tables["cp"], f, silver.CLEAN_ORDER_PAYMENTS_SQL)
    assert_same(tables["it"], f, silver.CLEAN_ORDER_ITEMS_SQL)
    assert_same(tables["pr"], f, silver.CLEAN_PRODUCTS_SQL)
    assert_same(silver.order_rejects(tables["read"]("shop_orders")), f, silver.ORDER_REJECTS_SQL)


def test_dim_customers(tables):
    assert_same(tables["dim"], tables["folder"], history.DIM_CUSTOMERS_SQL)

