"""Jobs of the product dimension, the sales fact and their building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import add_exact, composite_key as key_of, null_tokens
from strata.jobs.common import fresh_store, raw_tables, source
from strata.operators.aggregates import first_per_key
from strata.operators.quality import count_diff
from strata.plans import gold, history, merge, silver
from strata.plans.sqlparts import CLEAN_CTES, with_ctes
from strata.plans.warehouse import refresh_fact, write_fact


def _clean(spark, source_dir):
    raw = raw_tables(spark, source_dir)
    orders = silver.clean_orders(raw["orders"])
    return {
        "orders": orders,
        "customers": silver.clean_customers(raw["customers"]),
        "payments": silver.clean_order_payments(raw["payments"], orders),
        "products": silver.product_categories(raw["products"]),
        "items": silver.clean_order_items(raw["items"]),
    }


def sales(spark: SparkSession, source_dir: str) -> dict:
    """Clean tables, the customer dimension and the sold items as DataFrames, without publishing any table."""
    c = _clean(spark, source_dir)
    dim = history.rebuild_dim_customers(c["orders"], c["customers"]).checkpoint()
    sold = gold.sold_items(c["orders"], c["customers"], dim, c["items"], c["products"], c["payments"])
    return {**c, "dim_customers": dim, "sold": sold}


def _published_fact(spark, source_dir, label):
    """The dimension and the fact computed from the source tables and written to a fresh warehouse, the fact
    partitioned by purchase date and clustered by customer key and product; returns the store."""
    store = fresh_store(spark, label)
    c = _clean(spark, source_dir)
    joined = history.order_customers(c["orders"], c["customers"], *gold.ORDER_FACTS).checkpoint()
    dim = merge.publish_versions(store, "gold", "dim_customers", history.versions_of(history.dated_events(joined)))
    fact = gold.fact_sales(joined, None, dim, c["items"], c["products"], c["payments"])
    write_fact(store, fact, dim_version=store.commit_record("gold", "dim_customers")["version"])
    return store


def dim_products_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the product dimension with the current clean products."""
    store = fresh_store(spark, "dim_products")
    products = silver.clean_products(source(spark, source_dir, "shop_products"))
    return store.overwrite(gold.dim_products(products), "gold", "dim_products")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item-grain sales fact, written partitioned by purchase date and read back."""
    return _published_fact(spark, source_dir, "fact_sales").read("gold", "fact_sales")


def partitioned_clustered_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact written with one folder per purchase date, rows sorted by customer key and
    product inside each, read back in the fact's column order."""
    return _published_fact(spark, source_dir, "partitioned_fact").read("gold", "fact_sales")


def fact_sales_date_range(
    spark: SparkSession, source_dir: str, start: dt.date = dt.date(2022, 11, 1), end: dt.date = dt.date(2022, 11, 30)
) -> DataFrame:
    """Fact rows of a purchase-date range; the filter on the partition column prunes folders."""
    fact = _published_fact(spark, source_dir, "fact_range").read("gold", "fact_sales")
    return fact.filter(F.col(gold.FACT_PARTITION).between(F.lit(start), F.lit(end)))


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean(spark, source_dir)
    return gold.star_join(c["orders"], c["items"], c["products"], c["payments"])


def partition_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    measured = gold.item_measures(star_join(spark, source_dir))
    return measured.select("order_id", "order_item_id", "product_id", "price", "order_products_total_sale", "order_product_total_sale")


def partition_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.item_measures(star_join(spark, source_dir)).select("order_id", "order_item_id", "product_id", "order_product_qty")


def preaggregate_child(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.payment_summary(_clean(spark, source_dir)["payments"])


def one_row_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_per_key(_clean(spark, source_dir)["payments"], "order_id")


def composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    items = _clean(spark, source_dir)["items"]
    return items.select("order_id", "order_item_id", key_of("order_id", "order_item_id").alias("fact_id"))


def measure_addition(spark: SparkSession, source_dir: str) -> DataFrame:
    items = _clean(spark, source_dir)["items"]
    return items.select("order_id", "order_item_id", add_exact("price", "freight_value").alias("item_total"))


def reconcile_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose item count differs between the clean items and the fact."""
    tables = sales(spark, source_dir)
    return count_diff(tables["items"], tables["sold"], "order_id", "item_rows", "fact_rows")


def fact_sales_refresh_after_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge address changes reported late, then point the stored fact to the versions now valid."""
    store = _published_fact(spark, source_dir, "fact_refresh")
    merge.apply_batches(store, "gold", "dim_customers", source(spark, source_dir, "customer_late_changes"))
    refresh_fact(store)
    return store.read("gold", "fact_sales")


def fact_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of paid orders that were canceled or unavailable, written as a fact of their own."""
    store, c, raw = fresh_store(spark, "refunds"), _clean(spark, source_dir), raw_tables(spark, source_dir)
    every = store.overwrite(silver.typed_orders(raw["orders"]), "clean", "typed_orders")
    dim = history.rebuild_dim_customers(c["orders"], c["customers"])
    refunds = gold.fact_refunds(every, c["orders"], c["customers"], dim, c["items"], null_tokens(raw["payments"]))
    return store.overwrite(refunds, "gold", "fact_refunds")


# Reference SQL (DuckDB, over views named after the raw tables).
STAR_ROWS = """
star AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price, i.freight_value
  FROM clean_orders o JOIN clean_order_items i ON o.order_id = i.order_id
  JOIN clean_products p ON i.product_id = p.product_id
  WHERE o.order_id IN (SELECT order_id FROM clean_order_payments)
)"""
STAR_JOIN_SQL = with_ctes(CLEAN_CTES, STAR_ROWS, select="SELECT * FROM star")
PARTITION_SUM_SQL = with_ctes(CLEAN_CTES, STAR_ROWS, select="""
SELECT order_id, order_item_id, product_id, price,
       CAST(SUM(price) OVER (PARTITION BY order_id) AS DECIMAL(38,9)) AS order_products_total_sale,
       CAST(SUM(price) OVER (PARTITION BY order_id, product_id) AS DECIMAL(38,9)) AS order_product_total_sale
FROM star""")
PARTITION_COUNT_SQL = with_ctes(CLEAN_CTES, STAR_ROWS, select="""
SELECT order_id, order_item_id, product_id,
       CAST(COUNT(product_id) OVER (PARTITION BY order_id, product_id) AS BIGINT) AS order_product_qty
FROM star""")
PREAGGREGATE_CHILD_SQL = with_ctes(CLEAN_CTES, select="""
SELECT order_id, CAST(SUM(payment_installments) AS BIGINT) AS total_payment_installments,
       CAST(COUNT(*) AS BIGINT) AS payment_rows
FROM clean_order_payments GROUP BY order_id""")
COMPOSITE_KEY_SQL = with_ctes(CLEAN_CTES, select="""
SELECT order_id, order_item_id, order_id || '-' || order_item_id AS fact_id FROM clean_order_items""")
MEASURE_ADDITION_SQL = with_ctes(CLEAN_CTES, select="""
SELECT order_id, order_item_id, CAST(price + freight_value AS DECIMAL(38,9)) AS item_total FROM clean_order_items""")
