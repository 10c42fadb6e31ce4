"""Modelled layer: the product dimension and the item-grain sales fact.

The fact links every surviving order item to the customer version valid on its order's purchase
date (a point-in-time join), to its product and to the order's payment summary, and repeats
order-level and product-level measures on each item row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import add_exact, composite_key, utc_date
from strata.functions.parse import DECIMAL
from strata.operators.aggregates import to_grain
from strata.operators.joins import keep_referenced
from strata.operators.projection import project_rename
from strata.plans.history import resolve_versions
from strata.plans.silver import PRODUCT_COLUMNS

FACT_COLUMNS = [
    "fact_id", "order_id", "order_item_id", "customer_key", "product_id", "order_status",
    "order_purchase_date", "order_delivered_date", "total_payment_installments", "freight_value",
    "product_unit_price", "order_product_qty", "order_product_total_sale", "order_products_total_sale",
    "order_freight_value", "order_total_sale",
]
ORDER_FACTS = ["order_status", "order_delivered_customer_date"]
FACT_PARTITION = "order_purchase_date"
FACT_CLUSTER = ["customer_key", "product_id"]


def dim_products(clean_products: DataFrame) -> DataFrame:
    """Type 1 product dimension: the current clean products, six columns, no history."""
    return project_rename(clean_products, PRODUCT_COLUMNS)


def payment_summary(clean_payments: DataFrame) -> DataFrame:
    """One row per order: summed installments (NULLs skipped) and the number of payment rows."""
    return to_grain(
        clean_payments,
        ["order_id"],
        {
            "total_payment_installments": F.sum("payment_installments").cast("bigint"),
            "payment_rows": F.count(F.lit(1)).cast("bigint"),
        },
    )


def star_join(clean_orders: DataFrame, clean_items: DataFrame, products: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Orders x items x products at item grain, restricted to orders with a payment.

    Repeated order rows or product rows multiply an item; payments only filter.
    """
    items = clean_items.select("order_id", "order_item_id", "product_id", "price", "freight_value").join(products.select("product_id"), "product_id")
    joined = items.join(clean_orders.select("order_id"), "order_id", "inner")
    paid = keep_referenced(joined, clean_payments, "order_id")
    return paid.select("order_id", "order_item_id", "product_id", "price", "freight_value")


def item_measures(rows: DataFrame, price: str = "price", freight: str = "freight_value") -> DataFrame:
    """Add the order-level and order-and-product-level measures to each item row.

    order_product_qty counts rows per (order, product); order_product_total_sale sums their
    price; order_products_total_sale and order_freight_value sum price and freight per order.
    Sums skip NULLs and are NULL when all are NULL.

    Rows that come from a join on ``order_id`` lie together by order already, so the windows move none of them.
    An order with very many rows is summed in one task, which keeps what doesn't fit its memory on disk.
    """
    of_product, of_order = Window.partitionBy("order_id", "product_id"), Window.partitionBy("order_id")
    return rows.withColumns({
        "order_product_qty": F.count("product_id").over(of_product).cast("bigint"),
        "order_product_total_sale": F.sum(price).over(of_product).cast(DECIMAL),
    }).withColumns({
        "order_products_total_sale": F.sum(price).over(of_order).cast(DECIMAL),
        "order_freight_value": F.sum(freight).over(of_order).cast(DECIMAL),
    })


def sold_items(
    clean_orders: DataFrame,
    clean_customers: DataFrame | None,
    dim_customers: DataFrame,
    clean_items: DataFrame,
    products: DataFrame,
    clean_payments: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Items of known products in paid, delivered orders, each with its order's dates, its summed
    installments and the customer version valid on the purchase date. ``clean_customers`` is None if the orders
    are joined to their customer records already."""
    resolved = resolve_versions(
        clean_orders, clean_customers, dim_customers,
        order_columns=ORDER_FACTS, partitions=partitions,
    ).select(
        "order_id", "customer_key", "order_status", "order_purchase_date",
        utc_date("order_delivered_customer_date").alias("order_delivered_date"),
    )
    items = clean_items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    paid = payment_summary(clean_payments).select("order_id", "total_payment_installments")
    return items.join(products.select("product_id"), "product_id").join(resolved, "order_id").join(paid, "order_id")


def fact_sales(
    clean_orders: DataFrame,
    clean_customers: DataFrame | None,
    dim_customers: DataFrame,
    clean_items: DataFrame,
    products: DataFrame,
    clean_payments: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """The item-grain sales fact (16 columns, see ``FACT_COLUMNS``)."""
    rows = sold_items(clean_orders, clean_customers, dim_customers, clean_items, products, clean_payments, partitions)
    return item_measures(rows).select(
        composite_key("order_id", "order_item_id").alias("fact_id"),
        "order_id", "order_item_id", "customer_key", "product_id", "order_status",
        "order_purchase_date", "order_delivered_date", "total_payment_installments",
        F.col("freight_value").cast(DECIMAL).alias("freight_value"),
        F.col("price").cast(DECIMAL).alias("product_unit_price"),
        "order_product_qty", "order_product_total_sale", "order_products_total_sale", "order_freight_value",
        add_exact("order_products_total_sale", "order_freight_value").alias("order_total_sale"),
    )


REFUNDED = ["canceled", "unavailable"]


def fact_refunds(
    typed_orders: DataFrame,
    clean_orders: DataFrame,
    clean_customers: DataFrame,
    dim_customers: DataFrame,
    clean_items: DataFrame,
    raw_payments: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Items of paid orders that were canceled or unavailable, with the amount to refund.

    The customer dimension knows delivered orders only, so a row without a customer version on its date (or
    without a date or a customer record) stays, with a NULL ``customer_key``. No order is in the sales
    fact too, even if another export of it says delivered.
    """
    orders = typed_orders.where(F.col("order_status").isin(REFUNDED))
    orders = keep_referenced(orders, raw_payments, "order_id").join(clean_orders.select("order_id"), "order_id", "left_anti")
    resolved = resolve_versions(orders, clean_customers, dim_customers, ["order_status"], partitions, keep_unmatched=True)
    return clean_items.join(resolved, "order_id").select(
        composite_key("order_id", "order_item_id").alias("fact_id"),
        "order_id", "order_item_id", "customer_key", "product_id", "order_status", "order_purchase_date",
        F.col("price").alias("product_unit_price"), "freight_value",
        add_exact("price", "freight_value").alias("refund_value"),
    )
