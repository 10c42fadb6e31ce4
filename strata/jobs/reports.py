"""Jobs of the analytic reports and history audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.facts import sales
from strata.jobs.history import clean_inputs, rebuilt_dim
from strata.plans import reports, silver
from strata.jobs.common import source
from strata.plans.sqlparts import CLEAN_CTES, HISTORY_CTES, with_ctes


def monthly_revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = sales(spark, source_dir)
    return reports.monthly_revenue_by_city(tables["sold"], tables["dim_customers"], "price")


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = sales(spark, source_dir)
    return reports.sales_by_category_month(tables["sold"], tables["products"], "price")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.products_bought_together(sales(spark, source_dir)["sold"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_cohorts(*clean_inputs(spark, source_dir))


def order_payment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.clean_orders(source(spark, source_dir, "shop_orders"))
    items = silver.clean_order_items(source(spark, source_dir, "shop_order_items"))
    payments = silver.clean_order_payments(source(spark, source_dir, "shop_order_payments"), orders)
    return reports.order_payment_gaps(orders, items, payments)


def late_delivery_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, customers = clean_inputs(spark, source_dir)
    return reports.late_delivery_rate_by_state(orders, customers, rebuilt_dim(spark, source_dir))


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.clean_orders(source(spark, source_dir, "shop_orders"))
    payments = silver.clean_order_payments(source(spark, source_dir, "shop_order_payments"), orders)
    return reports.payment_mix_by_month(payments, orders)


def scd2_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.history_audit(rebuilt_dim(spark, source_dir))


def customer_moves_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_moves_by_state(rebuilt_dim(spark, source_dir))


# Reference SQL (DuckDB, over views named after the raw tables).
def _r(select):
    return with_ctes(CLEAN_CTES, HISTORY_CTES, select=select)


PAYMENT_MIX_BY_MONTH_SQL = with_ctes(CLEAN_CTES, select="""
SELECT m.month, p.payment_type, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(p.payment_value) AS DECIMAL(38,9)) AS payment_value, CAST(COUNT(DISTINCT p.order_id) AS BIGINT) AS orders
FROM clean_order_payments p
LEFT JOIN (SELECT order_id, CAST(date_trunc('month', CAST(MIN(order_purchase_timestamp) AS DATE)) AS DATE) AS month
           FROM clean_orders GROUP BY order_id) m ON p.order_id = m.order_id
GROUP BY 1, 2""")
CUSTOMER_MOVES_BY_STATE_SQL = _r("""
SELECT from_state, to_state, CAST(COUNT(*) AS BIGINT) AS moves, CAST(COUNT(DISTINCT customer_unique_id) AS BIGINT) AS persons
FROM (SELECT customer_unique_id, customer_state AS from_state,
             lead(customer_state) OVER w AS to_state, lead(customer_key) OVER w AS next_key
      FROM dim_customers WINDOW w AS (PARTITION BY customer_unique_id ORDER BY valid_from, customer_key))
WHERE next_key IS NOT NULL AND from_state IS DISTINCT FROM to_state
GROUP BY 1, 2""")
SCD2_HISTORY_AUDIT_SQL = _r("""
SELECT
  CAST((SELECT COUNT(DISTINCT customer_unique_id) FROM dim_customers) AS BIGINT) AS persons,
  CAST((SELECT COUNT(*) FROM dim_customers) AS BIGINT) AS versions,
  CAST((SELECT COUNT(*) FROM (SELECT customer_unique_id FROM dim_customers GROUP BY 1
                              HAVING COUNT(*) FILTER (WHERE valid_to IS NULL) <> 1)) AS BIGINT) AS bad_current,
  CAST((SELECT COUNT(*) FROM (SELECT valid_to, lead(valid_from) OVER w AS nf, lead(customer_key) OVER w AS nk
                              FROM dim_customers WINDOW w AS (PARTITION BY customer_unique_id ORDER BY valid_from, customer_key))
        WHERE nk IS NOT NULL AND valid_to IS DISTINCT FROM nf) AS BIGINT) AS bad_links,
  CAST((SELECT COUNT(*) FROM dim_customers WHERE valid_to < valid_from) AS BIGINT) AS inverted,
  CAST((SELECT COUNT(*) FROM dim_customers WHERE is_current IS DISTINCT FROM (valid_to IS NULL)) AS BIGINT) AS flag_mismatch,
  CAST((SELECT COUNT(*) FROM (SELECT customer_key FROM dim_customers GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys,
  CAST((SELECT COALESCE(MAX(customer_key), 0) - COUNT(DISTINCT customer_key) FROM dim_customers) AS BIGINT) AS key_gaps""")
CUSTOMER_COHORT_RETENTION_SQL = with_ctes(CLEAN_CTES, select="""
SELECT cohort_month, months_since, FIRST_VALUE(active_persons) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_persons,
       active_persons, active_persons / FIRST_VALUE(active_persons) OVER (PARTITION BY cohort_month ORDER BY months_since) AS retention
FROM (SELECT cohort_month, date_diff('month', cohort_month, bought) AS months_since, COUNT(DISTINCT person) AS active_persons
      FROM (SELECT person, bought, MIN(bought) OVER (PARTITION BY person) AS cohort_month
            FROM (SELECT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS bought
                  FROM clean_orders o JOIN clean_customers c USING (customer_id)
                  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL))
      GROUP BY 1, 2)""")
ORDER_PAYMENT_GAPS_SQL = with_ctes(CLEAN_CTES, select="""
SELECT order_id, CAST(SUM(owed) AS DECIMAL(38,9)) AS owed_value, CAST(SUM(paid) AS DECIMAL(38,9)) AS paid_value,
       CAST(SUM(paid) - SUM(owed) AS DECIMAL(38,9)) AS gap, CAST(SUM(unknown) AS BIGINT) AS unknown_amounts
FROM (SELECT order_id, COALESCE(price, 0) + COALESCE(freight_value, 0) AS owed, 0 AS paid,
             (price IS NULL)::INT + (freight_value IS NULL)::INT AS unknown FROM (SELECT DISTINCT * FROM clean_order_items)
      UNION ALL
      SELECT order_id, 0, COALESCE(payment_value, 0), (payment_value IS NULL)::INT FROM (SELECT DISTINCT * FROM clean_order_payments))
WHERE order_id IN (SELECT order_id FROM clean_orders)
GROUP BY order_id HAVING SUM(paid) <> SUM(owed)""")
