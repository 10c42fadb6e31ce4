"""Clean layer: typed, filtered copies of the five raw marketplace tables.

Each builder takes raw DataFrames (every column text) and returns the clean DataFrame; missing-
value tokens count as NULL. ``build_silver`` writes the five tables, gating orders, payments and
products on row counts: the candidate is written once as an unpublished snapshot, that snapshot
is counted, and it becomes the table only if the count equals the expected one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import null_tokens, parse_bigint, parse_decimal, parse_timestamp
from strata.functions.expr import fill_constant
from strata.operators.aggregates import lower_medians
from strata.operators.joins import attach_stats, keep_referenced
from strata.operators.projection import project_rename, replace_columns
from strata.operators.quality import CountMismatch
from strata.plans.sqlparts import CLEAN_CTES, ORDER_COLS, ts, with_ctes
from strata.sources.catalog import TableStore

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_customer_date", "order_estimated_delivery_date",
]
ORDER_TIMES = ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
]
MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
PRODUCT_COLUMNS = ["product_id", "product_category_name", *MEASURES]
ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "shipping_limit_date", "price", "freight_value"]
PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]

DELIVERED = "delivered"
UNKNOWN_CATEGORY = "unknown"


def order_is_valid() -> F.Column:
    """Status exactly 'delivered' (case and white space matter) and a delivery time that parses."""
    return (F.col("order_status") == F.lit(DELIVERED)) & parse_timestamp("order_delivered_customer_date").isNotNull()


def valid_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows that order cleaning keeps, all columns unchanged as text."""
    return raw_orders.filter(F.coalesce(order_is_valid(), F.lit(False)))


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders of every status, with the three times typed as UTC instants."""
    return null_tokens(raw_orders).select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMES],
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Delivered orders with a parseable delivery time; the three times typed as UTC instants."""
    delivered = F.col("order_delivered_customer_date").isNotNull()
    return typed_orders(raw_orders).filter((F.col("order_status") == DELIVERED) & delivered)


def order_rejects(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows that cleaning drops, unchanged, with ``reject_reason``: 'status' when the
    status is not exactly 'delivered' (NULL included), else 'delivery_time'. Together with
    ``valid_orders`` this accounts for every raw row exactly once."""
    status_ok = F.coalesce(F.col("order_status") == F.lit(DELIVERED), F.lit(False))
    time_ok = parse_timestamp("order_delivered_customer_date").isNotNull()
    reason = F.when(~status_ok, F.lit("status")).when(~time_ok, F.lit("delivery_time"))
    return raw_orders.select(*ORDER_COLUMNS, reason.alias("reject_reason")).filter(
        F.col("reject_reason").isNotNull()
    )


def clean_order_payments(raw_payments: DataFrame, clean_orders_df: DataFrame) -> DataFrame:
    """Typed payments of orders that survived cleaning (each payment row at most once)."""
    raw = null_tokens(raw_payments)
    kept = keep_referenced(raw, clean_orders_df, "order_id")
    return kept.select(
        "order_id",
        parse_bigint("payment_sequential").alias("payment_sequential"),
        "payment_type",
        parse_bigint("payment_installments").alias("payment_installments"),
        parse_decimal("payment_value").alias("payment_value"),
    )


def typed_products(raw_products: DataFrame) -> DataFrame:
    """Raw products with the four measures parsed as exact decimals, all columns in place."""
    return replace_columns(null_tokens(raw_products), {m: parse_decimal(m) for m in MEASURES})


def product_categories(raw_products: DataFrame) -> DataFrame:
    """Products with their category only, for jobs that don't need the measures."""
    category = fill_constant("product_category_name", UNKNOWN_CATEGORY).alias("product_category_name")
    return null_tokens(raw_products).select("product_id", category)


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Typed products: NULL category -> 'unknown', NULL measures -> their column's median.

    The median is the lower median (rank ceil(n/2)) of the parsed values over all rows. A column with no
    parsed value stays NULL. Row count is preserved.
    """
    typed = typed_products(raw_products)
    return with_medians(typed, typed)


def with_medians(products: DataFrame, typed: DataFrame, *more: str) -> DataFrame:
    """``products`` with gaps filled, measures by the medians of ``typed``, and any ``more`` columns."""
    joined = attach_stats(products, lower_medians(typed, {f"_median_{m}": m for m in MEASURES}))
    return joined.select(
        "product_id",
        fill_constant("product_category_name", UNKNOWN_CATEGORY).alias("product_category_name"),
        *[F.coalesce(F.col(m), F.col(f"_median_{m}")).alias(m) for m in MEASURES],
        *more,
    )


def clean_order_items(raw_items: DataFrame) -> DataFrame:
    """Typed items; every raw row kept, including items of unknown orders."""
    raw = null_tokens(raw_items)
    return raw.select(
        "order_id", "order_item_id", "product_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        parse_decimal("price").alias("price"),
        parse_decimal("freight_value").alias("freight_value"),
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Five-column projection of the customer records; values unchanged, no filter."""
    return project_rename(null_tokens(raw_customers), CUSTOMER_COLUMNS)


def gated_publish(store: TableStore, df: DataFrame, expected: int, layer: str, name: str) -> dict:
    """Stage ``df`` once, count the staged snapshot and publish it only if the count equals
    ``expected``; otherwise raise ``CountMismatch`` naming the table and both counts, leaving
    the previous table readable."""
    snap = store.stage(df, layer, name)
    staged = snap.count()
    if staged != expected:
        raise CountMismatch(f"{layer}.{name}: expected {expected} rows but staged {staged} rows")
    store.publish(snap, {"rows": staged})
    return {"table_name": name, "expected_rows": expected, "staged_rows": staged, "published": True}


SILVER_TABLES = ["clean_orders", "clean_order_payments", "clean_products", "clean_order_items", "clean_customers"]


def build_silver(
    store: TableStore,
    raw: dict[str, DataFrame],
    clean_layer: str = "clean",
) -> DataFrame:
    """Write the five clean tables and return (table_name, row_count) per published table.

    ``raw`` maps orders, payments, products, items and customers to raw DataFrames. Orders,
    payments and products are gated on counts; payments are cleaned against the clean_orders
    just published. A failed gate raises; tables published before it stay new and later ones
    keep their old content.
    """
    counts = []
    expected = valid_orders(null_tokens(raw["orders"].select(*ORDER_COLUMNS))).count()
    counts.append(gated_publish(store, clean_orders(raw["orders"]), expected, clean_layer, "clean_orders"))

    published_orders = store.read(clean_layer, "clean_orders")
    payments = clean_order_payments(raw["payments"], published_orders)
    expected = keep_referenced(null_tokens(raw["payments"]), published_orders, "order_id").count()
    counts.append(gated_publish(store, payments, expected, clean_layer, "clean_order_payments"))

    expected = raw["products"].count()
    products = clean_products(raw["products"])
    counts.append(gated_publish(store, products, expected, clean_layer, "clean_products"))

    for name, df in (
        ("clean_order_items", clean_order_items(raw["items"])),
        ("clean_customers", clean_customers(raw["customers"])),
    ):
        snap = store.stage(df, clean_layer, name)
        rows = snap.count()
        store.publish(snap, {"rows": rows})
        counts.append({"table_name": name, "staged_rows": rows})

    return store.spark.createDataFrame(
        [(c["table_name"], c["staged_rows"]) for c in counts], "table_name string, row_count bigint"
    )


# Reference SQL (DuckDB, over views named after the raw tables) for the clean tables.
CLEAN_ORDERS_SQL = with_ctes(CLEAN_CTES, select="SELECT * FROM clean_orders")
CLEAN_ORDER_PAYMENTS_SQL = with_ctes(CLEAN_CTES, select="SELECT * FROM clean_order_payments")
CLEAN_PRODUCTS_SQL = with_ctes(CLEAN_CTES, select="SELECT * FROM clean_products")
CLEAN_ORDER_ITEMS_SQL = with_ctes(CLEAN_CTES, select="SELECT * FROM clean_order_items")
CLEAN_CUSTOMERS_SQL = with_ctes(CLEAN_CTES, select="SELECT * FROM clean_customers")
ORDER_REJECTS_SQL = f"""
SELECT {', '.join(ORDER_COLS)},
       CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'status' ELSE 'delivery_time' END AS reject_reason
FROM shop_orders
WHERE NOT (COALESCE(order_status = 'delivered', FALSE) AND {ts('order_delivered_customer_date')} IS NOT NULL)
"""
SILVER_COUNTS_SQL = with_ctes(
    CLEAN_CTES,
    select="""
SELECT 'clean_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM clean_orders
UNION ALL SELECT 'clean_order_payments', CAST(COUNT(*) AS BIGINT) FROM clean_order_payments
UNION ALL SELECT 'clean_products', CAST(COUNT(*) AS BIGINT) FROM clean_products
UNION ALL SELECT 'clean_order_items', CAST(COUNT(*) AS BIGINT) FROM clean_order_items
UNION ALL SELECT 'clean_customers', CAST(COUNT(*) AS BIGINT) FROM clean_customers""",
)
