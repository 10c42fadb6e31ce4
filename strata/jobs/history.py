"""Jobs of the customer history (type 2 dimension) and its building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import fresh_store, source
from strata.operators.aggregates import max_key
from strata.operators.ordered import dense_keys
from strata.plans import history, silver
from strata.plans.history import ADDRESS, PERSON
from strata.plans.sqlparts import CLEAN_CTES, HISTORY_CTES, with_ctes


def clean_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = silver.clean_orders(source(spark, source_dir, "shop_orders"))
    customers = silver.clean_customers(source(spark, source_dir, "shop_customers"))
    return orders, customers


def rebuilt_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rebuilt dimension, published to a fresh warehouse and read back."""
    store = fresh_store(spark, "dim_customers")
    return store.overwrite(history.rebuild_dim_customers(*clean_inputs(spark, source_dir)), "gold", "dim_customers")


def dim_customers_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the customer dimension from the whole order history; replaces the table."""
    return rebuilt_dim(spark, source_dir)


def _flagged(spark, source_dir):
    return history.flag_islands(history.customer_events(*clean_inputs(spark, source_dir)))


def lag_previous_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flagged(spark, source_dir).select(
        PERSON, "order_id", "order_purchase_timestamp", "customer_city",
        F.col("previous_customer_city").alias("previous_city"),
    )


def flag_version_start(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flagged(spark, source_dir).select(
        PERSON, "order_id", "order_purchase_timestamp", "customer_city", F.col("version_start").cast("int")
    )


def running_sum_islands(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flagged(spark, source_dir).select(
        PERSON, "order_id", "order_purchase_timestamp", "customer_city",
        "customer_zip_code_prefix", "customer_state", "island",
    )


def group_min_collapse(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.collapse_islands(_flagged(spark, source_dir)).select(
        PERSON, "island", *ADDRESS, "first_purchase_date"
    )


def lead_valid_to(spark: SparkSession, source_dir: str) -> DataFrame:
    collapsed = history.collapse_islands(_flagged(spark, source_dir))
    return history.version_intervals(collapsed, number=None).select(PERSON, *ADDRESS, "valid_from", "valid_to")


def current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.current_versions(rebuilt_dim(spark, source_dir))


def filter_valid_at(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    return history.versions_valid_on(rebuilt_dim(spark, source_dir), day)


def max_key_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    return max_key(rebuilt_dim(spark, source_dir), "customer_key")


def surrogate_keys(spark: SparkSession, source_dir: str, offset: int = 0) -> DataFrame:
    """Dense keys offset+1..offset+N for the distinct persons, in code-point order."""
    persons = source(spark, source_dir, "shop_customers").select(PERSON).filter(F.col(PERSON).isNotNull()).distinct()
    return dense_keys(persons, [PERSON], "person_key", offset=offset)


def point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, customers = clean_inputs(spark, source_dir)
    dim = rebuilt_dim(spark, source_dir)
    return history.resolve_versions(orders, customers, dim).select(
        "order_id", PERSON, "order_purchase_date", "customer_key"
    )


def inner_equi_join(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, customers = clean_inputs(spark, source_dir)
    return history.order_customers(orders, customers).select(
        "order_id", "customer_id", "order_purchase_timestamp", PERSON, *ADDRESS
    )


# Reference SQL (DuckDB, over views named after the raw tables).
def _h(select):
    return with_ctes(CLEAN_CTES, HISTORY_CTES, select=select)


LAG_PREVIOUS_VALUE_SQL = _h("SELECT customer_unique_id, order_id, order_purchase_timestamp, customer_city, previous_city FROM lagged")
FLAG_VERSION_START_SQL = _h(
    "SELECT customer_unique_id, order_id, order_purchase_timestamp, customer_city, CAST(version_start AS INTEGER) AS version_start FROM islanded"
)
RUNNING_SUM_ISLANDS_SQL = _h("""
SELECT customer_unique_id, order_id, order_purchase_timestamp, customer_city, customer_zip_code_prefix,
       customer_state, island FROM islanded""")
GROUP_MIN_COLLAPSE_SQL = _h("""
SELECT customer_unique_id, island, customer_zip_code_prefix, customer_city, customer_state, first_purchase_date
FROM collapsed""")
LEAD_VALID_TO_SQL = _h("""
SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, valid_from, valid_to FROM versions""")
CURRENT_VERSIONS_SQL = _h("SELECT * FROM dim_customers WHERE valid_to IS NULL")
FILTER_VALID_AT_SQL = _h("""
SELECT * FROM dim_customers
WHERE valid_from <= DATE '2023-06-30' AND (valid_to IS NULL OR DATE '2023-06-30' < valid_to)""")
MAX_KEY_OFFSET_SQL = _h("SELECT CAST(COALESCE(MAX(customer_key), 0) AS BIGINT) AS max_key FROM dim_customers")
SURROGATE_KEYS_SQL = """
SELECT customer_unique_id, CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS person_key
FROM (SELECT DISTINCT customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL)"""
INNER_EQUI_JOIN_SQL = with_ctes(CLEAN_CTES, select="""
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, c.customer_unique_id, c.customer_zip_code_prefix,
       c.customer_city, c.customer_state
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id""")
