"""Shared helpers of the jobs: reading source tables and opening a fresh warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import scratch_root
from strata.sources.catalog import TableStore


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fresh_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, scratch_root(spark, label))


RAW_TABLES = {
    "orders": "shop_orders",
    "customers": "shop_customers",
    "items": "shop_order_items",
    "payments": "shop_order_payments",
    "products": "shop_products",
}


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {k: source(spark, source_dir, v) for k, v in RAW_TABLES.items()}
