"""Jobs of the clean layer and of its column-level operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import null_tokens, parse_bigint, parse_decimal, parse_timestamp, utc_date
from strata.functions.expr import fill_constant as fill_null
from strata.jobs.common import fresh_store, raw_tables, source
from strata.operators.aggregates import halves, lower_medians, row_count as count_rows
from strata.operators.joins import attach_stats, keep_referenced
from strata.operators.projection import extend_columns as extend, project_rename as project
from strata.operators.projection import replace_columns as replace
from strata.operators.quality import multi_valued, repeated_keys
from strata.plans import dedupe, silver
from strata.plans.silver import MEASURES
from strata.plans.sqlparts import CLEAN_CTES, MEASURES as SQL_MEASURES, bigint, dec, nulled, ts
from strata.plans.sqlparts import with_ctes
from strata.sources.csv import with_lineage

MEDIAN_NAMES = {
    "median_weight": "product_weight_g",
    "median_length": "product_length_cm",
    "median_height": "product_height_cm",
    "median_width": "product_width_cm",
}


def _publish_clean_orders(spark, source_dir, store):
    raw = source(spark, source_dir, "shop_orders")
    expected = silver.valid_orders(null_tokens(raw)).count()
    silver.gated_publish(store, silver.clean_orders(raw), expected, "clean", "clean_orders")
    return store.read("clean", "clean_orders")


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders with a parseable delivery time, published behind a count gate."""
    return _publish_clean_orders(spark, source_dir, fresh_store(spark, "clean_orders"))


def clean_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed payments of the published clean orders, behind a count gate."""
    store = fresh_store(spark, "clean_order_payments")
    orders = _publish_clean_orders(spark, source_dir, store)
    raw = source(spark, source_dir, "shop_order_payments")
    expected = keep_referenced(null_tokens(raw), orders, "order_id").count()
    silver.gated_publish(store, silver.clean_order_payments(raw, orders), expected, "clean", "clean_order_payments")
    return store.read("clean", "clean_order_payments")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, imputed products behind a count gate (row count preserved)."""
    store = fresh_store(spark, "clean_products")
    raw = source(spark, source_dir, "shop_products")
    silver.gated_publish(store, silver.clean_products(raw), raw.count(), "clean", "clean_products")
    return store.read("clean", "clean_products")


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order items, every raw row kept; written without a gate."""
    store = fresh_store(spark, "clean_order_items")
    return store.overwrite(silver.clean_order_items(source(spark, source_dir, "shop_order_items")), "clean", "clean_order_items")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-column customer projection; written without a gate."""
    store = fresh_store(spark, "clean_customers")
    return store.overwrite(silver.clean_customers(source(spark, source_dir, "shop_customers")), "clean", "clean_customers")


def clean_orders_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows that cleaning drops, with the reason, written as a quarantine table."""
    store = fresh_store(spark, "clean_orders_rejects")
    return store.overwrite(silver.order_rejects(source(spark, source_dir, "shop_orders")), "quarantine", "clean_orders_rejects")


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five clean tables with their gates; one row count per published table."""
    return silver.build_silver(fresh_store(spark, "silver_build"), raw_tables(spark, source_dir))


def stage_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the clean_orders candidate once, count it, publish it from that snapshot."""
    store = fresh_store(spark, "stage_table")
    snap = store.stage(silver.clean_orders(source(spark, source_dir, "shop_orders")), "clean", "clean_orders")
    rows = snap.count()
    store.publish(snap, {"rows": rows})
    return snap.read()


def gated_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish clean_products only if its staged count equals the raw count."""
    store = fresh_store(spark, "gated_publish")
    raw = source(spark, source_dir, "shop_products")
    r = silver.gated_publish(store, silver.clean_products(raw), raw.count(), "clean", "clean_products")
    return spark.createDataFrame(
        [(r["table_name"], r["expected_rows"], r["staged_rows"], r["published"])],
        "table_name string, expected_rows bigint, staged_rows bigint, published boolean",
    )


def silver_deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean tables, then copies of them without repeated rows and keys; count what was left out."""
    store, raw = fresh_store(spark, "deduplicate"), raw_tables(spark, source_dir)
    silver.build_silver(store, raw)
    return dedupe.deduplicate(store, raw["products"])


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain, filtered and semi-joined row counts, as the count gates use them."""
    orders = null_tokens(source(spark, source_dir, "shop_orders"))
    payments = null_tokens(source(spark, source_dir, "shop_order_payments"))
    clean = silver.clean_orders(orders)
    total = count_rows(orders, name="orders_total")
    qualifying = count_rows(silver.valid_orders(orders), name="orders_qualifying")
    paid = count_rows(keep_referenced(payments, clean, "order_id"), name="payments_of_clean_orders")
    return total.crossJoin(qualifying).crossJoin(paid)


def approx_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower medians of the four product measures."""
    typed = silver.typed_products(source(spark, source_dir, "shop_products"))
    return lower_medians(typed, MEDIAN_NAMES)


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product measures with gaps filled by the column's exact lower median."""
    typed = silver.typed_products(source(spark, source_dir, "shop_products"))
    medians = lower_medians(typed, {f"_m_{m}": m for m in MEASURES})
    return attach_stats(typed, medians).select(
        "product_id", *[F.coalesce(F.col(m), F.col(f"_m_{m}")).alias(m) for m in MEASURES]
    )


def quantile_array_element(spark: SparkSession, source_dir: str) -> DataFrame:
    """(Minimum, median, maximum) of product weight as an array, and its element 1."""
    typed = silver.typed_products(source(spark, source_dir, "shop_products"))
    return halves(typed, "product_weight_g")


def cross_join_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its parsed weight and the global weight count and maximum."""
    typed = silver.typed_products(source(spark, source_dir, "shop_products")).select("product_id", "product_weight_g")
    stats = typed.agg(
        F.count("product_weight_g").cast("bigint").alias("weight_values"),
        F.max("product_weight_g").alias("weight_max"),
    )
    return attach_stats(typed, stats)


def fill_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product category with NULL (or a missing-value token) replaced by 'unknown'."""
    raw = null_tokens(source(spark, source_dir, "shop_products"))
    return raw.select("product_id", fill_null("product_category_name", silver.UNKNOWN_CATEGORY).alias("product_category_name"))


def safe_parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = source(spark, source_dir, "shop_orders")
    return raw.select(
        "order_id",
        F.col("order_delivered_customer_date").alias("delivered_text"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_at"),
    )


def safe_cast_integer(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = source(spark, source_dir, "shop_order_payments")
    return raw.select(
        "order_id",
        F.col("payment_installments").alias("installments_text"),
        parse_bigint("payment_installments").alias("installments"),
    )


def safe_cast_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = source(spark, source_dir, "shop_order_items")
    return raw.select("order_id", "order_item_id", F.col("price").alias("price_text"), parse_decimal("price").alias("price"))


def timestamp_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.clean_orders(source(spark, source_dir, "shop_orders"))
    return orders.select(
        "order_id",
        utc_date("order_purchase_timestamp").alias("order_purchase_date"),
        utc_date("order_delivered_customer_date").alias("order_delivered_date"),
    )


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = source(spark, source_dir, "shop_order_items")
    return project(raw, ["order_id", "order_item_id", "product_id", ("price", "product_unit_price"), "freight_value"])


def replace_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = source(spark, source_dir, "shop_products")
    return replace(raw, {m: parse_decimal(m) for m in MEASURES})


def extend_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = source(spark, source_dir, "shop_orders")
    purchase = parse_timestamp("order_purchase_timestamp")
    return extend(raw, {"purchase_ts": purchase, "purchase_date": utc_date(purchase)})


def filter_valid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.valid_orders(source(spark, source_dir, "shop_orders"))


def semi_join_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    payments = source(spark, source_dir, "shop_order_payments")
    orders = silver.clean_orders(source(spark, source_dir, "shop_orders"))
    return keep_referenced(payments, orders, "order_id")


def multi_valued_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = silver.clean_customers(source(spark, source_dir, "shop_customers"))
    return multi_valued(customers, "customer_unique_id", "customer_city", "city_count")


DUPLICATE_KEYS = {
    "shop_orders": ["order_id"],
    "shop_customers": ["customer_id"],
    "shop_products": ["product_id"],
    "shop_order_items": ["order_id", "order_item_id"],
    "shop_order_payments": ["order_id", "payment_sequential"],
}


def duplicate_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source keys on more than one raw row, with the number of distinct complete rows."""
    out = None
    for table, keys in DUPLICATE_KEYS.items():
        part = repeated_keys(source(spark, source_dir, table), table, keys)
        out = part if out is None else out.unionByName(part)
    return out


def lineage_stamp(spark: SparkSession, source_dir: str, ingested_at=None) -> DataFrame:
    """Customer rows with the ingestion instant and the source file name on every row."""
    at = ingested_at or dt.datetime.now(dt.timezone.utc)
    return with_lineage(source(spark, source_dir, "shop_customers"), at, "shop_customers.csv")


# Reference SQL (DuckDB, over views named after the raw tables).
ROW_COUNT_SQL = with_ctes(CLEAN_CTES, select="""
SELECT CAST((SELECT COUNT(*) FROM shop_orders) AS BIGINT) AS orders_total,
       CAST((SELECT COUNT(*) FROM clean_orders) AS BIGINT) AS orders_qualifying,
       CAST((SELECT COUNT(*) FROM clean_order_payments) AS BIGINT) AS payments_of_clean_orders""")
APPROX_MEDIAN_SQL = with_ctes(CLEAN_CTES, select="""
SELECT quantile_disc(product_weight_g, 0.5) AS median_weight, quantile_disc(product_length_cm, 0.5) AS median_length,
       quantile_disc(product_height_cm, 0.5) AS median_height, quantile_disc(product_width_cm, 0.5) AS median_width
FROM typed_products""")
IMPUTE_MEDIAN_SQL = with_ctes(CLEAN_CTES, select="SELECT product_id, " + ", ".join(
    f"COALESCE({m}, med_{m}) AS {m}" for m in SQL_MEASURES) + " FROM typed_products CROSS JOIN product_medians")
QUANTILE_ARRAY_ELEMENT_SQL = with_ctes(CLEAN_CTES, select="""
SELECT [MIN(product_weight_g), quantile_disc(product_weight_g, 0.5), MAX(product_weight_g)] AS boundaries,
       quantile_disc(product_weight_g, 0.5) AS picked
FROM typed_products""")
CROSS_JOIN_STATS_SQL = with_ctes(CLEAN_CTES, select="""
SELECT product_id, product_weight_g, CAST(COUNT(product_weight_g) OVER () AS BIGINT) AS weight_values,
       MAX(product_weight_g) OVER () AS weight_max
FROM typed_products""")
FILL_CONSTANT_SQL = with_ctes(CLEAN_CTES, select="SELECT product_id, product_category_name FROM clean_products")
SAFE_PARSE_TIMESTAMP_SQL = f"""
SELECT order_id, order_delivered_customer_date AS delivered_text, {ts('order_delivered_customer_date')} AS delivered_at
FROM shop_orders"""
SAFE_CAST_INTEGER_SQL = f"""
SELECT order_id, payment_installments AS installments_text, {bigint('payment_installments')} AS installments
FROM shop_order_payments"""
SAFE_CAST_DECIMAL_SQL = f"""
SELECT order_id, order_item_id, price AS price_text, {dec('price')} AS price FROM shop_order_items"""
TIMESTAMP_TO_DATE_SQL = with_ctes(CLEAN_CTES, select="""
SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
       CAST(order_delivered_customer_date AS DATE) AS order_delivered_date
FROM clean_orders""")
PROJECT_RENAME_SQL = """
SELECT order_id, order_item_id, product_id, price AS product_unit_price, freight_value FROM shop_order_items"""
REPLACE_COLUMNS_SQL = "SELECT product_id, product_category_name, product_photos_qty, " + ", ".join(
    f"{dec(m)} AS {m}" for m in SQL_MEASURES) + " FROM shop_products"
EXTEND_COLUMNS_SQL = f"""
SELECT *, {ts('order_purchase_timestamp')} AS purchase_ts, CAST({ts('order_purchase_timestamp')} AS DATE) AS purchase_date
FROM shop_orders"""
FILTER_VALID_ROWS_SQL = f"""
SELECT * FROM shop_orders
WHERE order_status = 'delivered' AND {ts('order_delivered_customer_date')} IS NOT NULL"""
SEMI_JOIN_FILTER_SQL = with_ctes(CLEAN_CTES, select="""
SELECT * FROM shop_order_payments WHERE order_id IN (SELECT order_id FROM clean_orders)""")
MULTI_VALUED_ENTITIES_SQL = with_ctes(CLEAN_CTES, select="""
SELECT customer_unique_id, CAST(COUNT(DISTINCT customer_city) AS BIGINT) AS city_count
FROM clean_customers WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id HAVING COUNT(DISTINCT customer_city) > 1""")


def _dup_sql(table, cols, keys):
    key = " || '|' || ".join(keys)
    cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT ({', '.join(cols)})) AS BIGINT) AS distinct_rows
FROM {table} WHERE {cond}
GROUP BY {key} HAVING COUNT(*) > 1"""


DUPLICATE_SOURCE_KEYS_SQL = " UNION ALL ".join(
    _dup_sql(t, cols, DUPLICATE_KEYS[t])
    for t, cols in [
        ("shop_orders", ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                         "order_delivered_customer_date", "order_estimated_delivery_date"]),
        ("shop_customers", ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]),
        ("shop_products", ["product_id", "product_category_name", "product_photos_qty", "product_weight_g",
                           "product_length_cm", "product_height_cm", "product_width_cm"]),
        ("shop_order_items", ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]),
        ("shop_order_payments", ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]),
    ]
)
STAGE_TABLE_SQL = with_ctes(CLEAN_CTES, select="SELECT * FROM clean_orders")
GATED_PUBLISH_SQL = """
SELECT 'clean_products' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows,
       CAST(COUNT(*) AS BIGINT) AS staged_rows, TRUE AS published
FROM shop_products"""
