"""Analytic reports over the star schema and audits of the customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import month_start, utc_date
from strata.functions.parse import DECIMAL
from strata.operators.ordered import with_next
from strata.plans.history import PERSON, resolve_versions


def monthly_revenue_by_city(fact: DataFrame, dim_customers: DataFrame, price: str = "product_unit_price") -> DataFrame:
    """Item revenue per purchase month and the city the customer lived in at purchase."""
    versions = dim_customers.select("customer_key", "customer_city")
    joined = fact.select("customer_key", "order_purchase_date", price).join(versions, "customer_key")
    return joined.groupBy(month_start("order_purchase_date").alias("month"), "customer_city").agg(
        F.sum(price).cast(DECIMAL).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("item_rows"),
    )


def sales_by_category_month(fact: DataFrame, dim_products: DataFrame, price: str = "product_unit_price") -> DataFrame:
    """Item revenue, item rows and distinct orders per purchase month and product category."""
    products = dim_products.select("product_id", "product_category_name")
    joined = fact.select("product_id", "order_id", "order_purchase_date", price).join(products, "product_id")
    return joined.groupBy(month_start("order_purchase_date").alias("month"), "product_category_name").agg(
        F.sum(price).cast(DECIMAL).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("item_rows"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )


def late_delivery_rate_by_state(
    clean_orders: DataFrame, clean_customers: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Share of delivered orders arriving after the promised date, by the customer's state at
    purchase. Only matches with a promised date count; late means a later UTC date."""
    resolved = resolve_versions(
        clean_orders, clean_customers, dim_customers,
        order_columns=["order_delivered_customer_date", "order_estimated_delivery_date"],
        version_columns=("customer_state",),
    ).filter(F.col("order_estimated_delivery_date").isNotNull())
    late = utc_date("order_delivered_customer_date") > utc_date("order_estimated_delivery_date")
    agg = resolved.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_orders"),
    )
    return agg.withColumn("late_share", (F.col("late_orders") / F.col("orders")).cast("double"))


def payment_mix_by_month(clean_payments: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Payments per payment type and purchase month of their order (earliest purchase time among
    the order's clean rows; NULL if none)."""
    months = clean_orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("_first"))
    months = months.select("order_id", month_start(utc_date("_first")).alias("month"))
    joined = clean_payments.join(months, "order_id", "left")
    return joined.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("payment_value").cast(DECIMAL).alias("payment_value"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )


def customer_cohorts(clean_orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Persons per month of their first purchase, and how many of them bought again in later months.

    A person's purchases are reduced to the set of months with one, so frequent buyers and repeated rows
    weigh nothing.
    """
    month = month_start(utc_date("order_purchase_timestamp"))
    purchases = clean_orders.where("order_purchase_timestamp is not null").select("customer_id", month.alias("month"))
    persons = clean_customers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON)
    months = purchases.join(persons, "customer_id").groupBy(PERSON).agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = lambda c: F.year(c) * 12 + F.month(c)
    since = (number("month") - number("cohort_month")).cast("bigint")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_persons"))
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("active_persons").alias("cohort_persons"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_persons", "active_persons",
        (F.col("active_persons") / F.col("cohort_persons")).alias("retention"),
    )


def order_payment_gaps(clean_orders: DataFrame, clean_items: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Orders whose payments don't add up to their items and freight.

    Repeated rows count once. An amount that can't be read adds 0 and is counted in ``unknown_amounts``.
    """

    def per_order(rows: DataFrame, amounts: list[str], name: str) -> DataFrame:
        rows = rows.where("order_id is not null").distinct()
        known = sum((F.coalesce(F.sum(c), F.lit(0)).cast(DECIMAL).cast("decimal(36,9)") for c in amounts), F.lit(0).cast("decimal(36,9)"))
        missing = sum((F.count(F.when(F.col(c).isNull(), 1)) for c in amounts), F.lit(0))
        return rows.groupBy("order_id").agg(known.cast(DECIMAL).alias(name), missing.alias(f"_{name}"))

    orders = clean_orders.where("order_id is not null").select("order_id").distinct()
    both = orders.join(per_order(clean_items, ["price", "freight_value"], "owed_value"), "order_id", "left").join(
        per_order(clean_payments, ["payment_value"], "paid_value"), "order_id", "left"
    ).na.fill(0)
    gap = F.col("paid_value").cast("decimal(37,9)") - F.col("owed_value").cast("decimal(37,9)")
    unknown = (F.col("_owed_value") + F.col("_paid_value")).cast("bigint").alias("unknown_amounts")
    return both.where("paid_value <> owed_value").select("order_id", "owed_value", "paid_value", gap.cast(DECIMAL).alias("gap"), unknown)


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with how much more often than chance they meet (lift)."""
    held = fact.select("order_id", "product_id").distinct()
    orders = held.agg(F.count_distinct("order_id").alias("orders"))
    single = held.groupBy("product_id").agg(F.count("*").alias("n"))
    side = lambda x: held.select("order_id", F.col("product_id").alias(f"product_{x}"))
    pairs = side("a").join(side("b"), "order_id").where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for x in "ab":
        pairs = pairs.join(single.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}")), f"product_{x}")
    lift = F.col("orders_together") * F.col("orders").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(orders)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def _consecutive_versions(dim: DataFrame, value: str, next_name: str) -> DataFrame:
    """Each version with ``value`` of the person's next version (ordered by valid_from, then
    customer_key), as a struct so a NULL value and "no next version" stay apart."""
    v = dim.withColumn("_val", F.struct(F.col(value).alias("v")))
    return with_next(v, PERSON, ["valid_from", "customer_key"], "_val", next_name).drop("_val")


def customer_moves_by_state(dim: DataFrame) -> DataFrame:
    """Moves between states: consecutive versions of a person whose state differs (NULL-safe)."""
    paired = _consecutive_versions(dim, "customer_state", "_next")
    moves = paired.filter(F.col("_next").isNotNull() & ~F.col("customer_state").eqNullSafe(F.col("_next.v")))
    return moves.groupBy(F.col("customer_state").alias("from_state"), F.col("_next.v").alias("to_state")).agg(
        F.count(F.lit(1)).cast("bigint").alias("moves"),
        F.count_distinct(PERSON).cast("bigint").alias("persons"),
    )


def history_audit(dim: DataFrame) -> DataFrame:
    """One row of invariant counts; all but persons and versions are 0 for a sound dimension."""
    paired = _consecutive_versions(dim, "valid_from", "_next")
    per_row = paired.select(
        PERSON,
        "customer_key",
        (F.col("_next").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("_next.v"))).alias("bad_link"),
        (F.col("valid_to") < F.col("valid_from")).alias("inverted"),
        (~F.col("is_current").eqNullSafe(F.col("valid_to").isNull())).alias("flag_mismatch"),
        F.col("valid_to").isNull().alias("open"),
    )
    persons = per_row.groupBy(PERSON).agg(F.count(F.when(F.col("open"), 1)).alias("_open"))
    keys = per_row.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_row.agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count(F.when(F.col("bad_link"), 1)).cast("bigint").alias("bad_links"),
        F.count(F.when(F.col("inverted"), 1)).cast("bigint").alias("inverted"),
        F.count(F.when(F.col("flag_mismatch"), 1)).cast("bigint").alias("flag_mismatch"),
    )
    person_stats = persons.agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"),
        F.count(F.when(F.col("_open") != 1, 1)).cast("bigint").alias("bad_current"),
    )
    key_stats = keys.agg(
        F.count(F.when(F.col("_n") > 1, 1)).cast("bigint").alias("duplicate_keys"),
        (F.coalesce(F.max("customer_key"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("key_gaps"),
    )
    one = person_stats.crossJoin(totals).crossJoin(key_stats)
    return one.select(
        "persons", "versions", "bad_current", "bad_links", "inverted", "flag_mismatch", "duplicate_keys", "key_gaps"
    )
