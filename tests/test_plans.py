"""Physical plans of the main builders: JVM-only expressions, pruned scans, pruned partitions."""

import os

from pyspark.sql import functions as F

from strata.plans import gold, history, silver
from strata.plans.warehouse import write_fact
from strata.sources.catalog import TableStore

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_and_prunes_columns(spark, data_dir, tmp_root):
    folder = os.path.join(data_dir, "sf0.001")
    read = lambda t: spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
    co = silver.clean_orders(read("shop_orders"))
    cc = silver.clean_customers(read("shop_customers"))
    dim = history.rebuild_dim_customers(co, cc)
    fact = gold.fact_sales(
        co, cc, dim, silver.clean_order_items(read("shop_order_items")),
        gold.dim_products(silver.clean_products(read("shop_products"))),
        silver.clean_order_payments(read("shop_order_payments"), co),
    )
    fact.count()
    plan = _plan(fact)
    assert not any(node in plan for node in PYTHON_NODES)
    # The item scan reads only the columns the fact needs (seller_id is never read).
    assert "seller_id" not in plan

    store = TableStore(spark, tmp_root)
    written = write_fact(store, fact)
    ranged = written.filter(F.col("order_purchase_date").between("2022-11-01", "2022-11-30"))
    ranged.count()
    assert "PartitionFilters: [isnotnull(order_purchase_date" in _plan(ranged)
