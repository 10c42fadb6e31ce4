"""Jobs whose result plain SQL cannot state exactly, checked by brute force instead."""

import os

from pyspark.sql import functions as F

from strata.jobs import clean, facts, merges
from strata.plans import merge, silver


def test_one_row_per_key_keeps_one_whole_input_row(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = facts.one_row_per_key(spark, folder).collect()
    orders = silver.clean_orders(spark.read.parquet(os.path.join(folder, "shop_orders.parquet")))
    payments = silver.clean_order_payments(spark.read.parquet(os.path.join(folder, "shop_order_payments.parquet")), orders)
    inputs = {tuple(r) for r in payments.collect()}
    keys = [r.order_id for r in got]
    assert len(keys) == len(set(keys)) == payments.select("order_id").distinct().count()
    assert all(tuple(r) in inputs for r in got)


def test_atomic_apply_equals_accepted_batches_only(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = sorted(tuple(r) for r in merges.atomic_apply(spark, folder).collect())
    store, changes = merges._start(spark, folder, "expected_atomic")
    for b in (1, 5):
        try:
            merge.apply_batch(store, *merges.DIM, merge.batch_rows(changes, b))
        except merge.BatchRejected:
            pass
    assert got == sorted(tuple(r) for r in store.read(*merges.DIM).collect())


def test_batch_log_lists_every_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    log = merges.scd2_batch_log(spark, folder)
    changes = spark.read.parquet(os.path.join(folder, "customer_change_batches.parquet"))
    ids = sorted(r[0] for r in changes.select("batch_id").filter(F.col("batch_id").isNotNull()).distinct().collect())
    rows = log.orderBy("batch_id").collect()
    assert [r.batch_id for r in rows] == ids
    assert all((r.status == "rejected") == (r.reason is not None) for r in rows)


def test_lineage_stamp_job(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = clean.lineage_stamp(spark, folder)
    src = spark.read.parquet(os.path.join(folder, "shop_customers.parquet"))
    assert out.count() == src.count()
    assert out.select("_source_file").distinct().collect()[0][0] == "shop_customers.csv"
    assert out.select("_ingested_at").distinct().count() == 1
