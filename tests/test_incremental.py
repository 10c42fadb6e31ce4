"""Applying change batches in order: resumable, all-or-nothing, and the same as a stream."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.plans import history, merge, silver
from strata.sources.catalog import TableStore
from strata.streaming.changes import merge_change_stream


def _setup(spark, data_dir, root):
    folder = os.path.join(data_dir, "sf0.001")
    read = lambda t: spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
    dim = history.rebuild_dim_customers(silver.clean_orders(read("shop_orders")), silver.clean_customers(read("shop_customers")))
    store = TableStore(spark, root)
    store.overwrite(dim, "gold", "dim_customers")
    return store, read("customer_change_batches")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_apply_batches_resumes_and_matches_one_by_one(spark, data_dir, tmp_path):
    store, changes = _setup(spark, data_dir, str(tmp_path / "a"))
    full = _rows(merge.apply_batches(store, "gold", "dim_customers", changes))
    log = {r.batch_id: r.status for r in merge.batch_log(store, "gold", "dim_customers").collect()}
    assert "rejected" in log.values() and len(log) == changes.select("batch_id").distinct().count()

    # One by one, stopping after batch 7 and resuming with a fresh call.
    store2, _ = _setup(spark, data_dir, str(tmp_path / "b"))
    merge.apply_batches(store2, "gold", "dim_customers", changes.filter(F.col("batch_id") <= 7))
    resumed = _rows(merge.apply_batches(store2, "gold", "dim_customers", changes))
    assert resumed == full

    # By hand: each batch in order, swallowing rejections.
    store3, _ = _setup(spark, data_dir, str(tmp_path / "c"))
    ids = sorted(r[0] for r in changes.select("batch_id").distinct().collect() if r[0] is not None)
    for b in ids:
        try:
            merge.apply_batch(store3, "gold", "dim_customers", merge.batch_rows(changes, b))
        except merge.BatchRejected:
            pass
    assert _rows(store3.read("gold", "dim_customers")) == full


def test_stream_matches_batch_run(spark, data_dir, tmp_path):
    store, changes = _setup(spark, data_dir, str(tmp_path / "s"))
    landing = str(tmp_path / "landing")
    changes.repartitionByRange(3, "batch_id").sortWithinPartitions("batch_id").write.parquet(landing)
    streamed = _rows(merge_change_stream(spark, store, "gold", "dim_customers", landing, str(tmp_path / "ck")))
    # Restarting from the saved progress changes nothing.
    again = _rows(merge_change_stream(spark, store, "gold", "dim_customers", landing, str(tmp_path / "ck")))
    batch_store, _ = _setup(spark, data_dir, str(tmp_path / "t"))
    assert streamed == again == _rows(merge.apply_batches(batch_store, "gold", "dim_customers", changes))


def test_batch_that_arrives_in_parts_is_applied_whole(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "w"))
    day = dt.date(2024, 1, 1)
    dim = "customer_key bigint, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, valid_from date, valid_to date, is_current boolean"
    store.overwrite(spark.createDataFrame([(1, "p", "1", "old", "SP", day, None, True)], dim), "gold", "dim_customers")
    landing, saved = str(tmp_path / "landing"), str(tmp_path / "saved")

    def arrive(*rows):
        rows = [(b, person, "2", city, "SP", dt.date(2024, 2, b)) for b, person, city in rows]
        spark.createDataFrame(rows, merge.BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run(ended):
        dim = merge_change_stream(spark, store, "gold", "dim_customers", landing, saved, 1, input_ended=ended)
        return {(r.customer_unique_id, r.customer_city) for r in dim.collect() if r.is_current}

    arrive((1, "p", "new"))
    assert run(False) == {("p", "old")}
    arrive((1, "q", "other"))  # the second part comes after a restart
    arrive((2, "p", "newer"))
    assert run(False) == {("p", "new"), ("q", "other")}
    assert run(True) == {("p", "newer"), ("q", "other")}
    arrive((1, "r", "too late"))
    assert run(True) == {("p", "newer"), ("q", "other")}
    log = [(r.batch_id, r.status) for r in merge.batch_log(store, "gold", "dim_customers").orderBy("version").collect()]
    assert log == [(1, "applied"), (2, "applied"), (1, "late")]


def test_several_batches_leave_versions_of_other_persons_where_they_are(spark, tmp_path):
    store, table, day = TableStore(spark, str(tmp_path / "w")), ("gold", "dim_customers"), dt.date(2024, 1, 1)
    persons = [(i, p, "1", "old", "SP", day, None, True) for i, p in enumerate("abcdef", 1)]
    merge.publish_versions(store, *table, spark.createDataFrame(persons, history.DIM_SCHEMA))
    moves = [(1, "a", 1), (2, "a", 2), (2, "a", 3), (3, "b", 3), (4, "a", 4), (4, "g", 4)]  # batch 2 is rejected
    changes = spark.createDataFrame([(b, p, "2", f"city{n}", "SP", dt.date(2024, 2, n)) for b, p, n in moves], merge.BATCH_SCHEMA)
    got = merge.apply_batches(store, *table, changes).collect()
    assert sorted((r.customer_key, r.customer_unique_id, r.customer_city) for r in got if r.is_current) == [
        (3, "c", "old"), (4, "d", "old"), (5, "e", "old"), (6, "f", "old"), (8, "b", "city3"), (9, "g", "city4"), (10, "a", "city4"),
    ]
    applied = [set(r["groups"][merge.OPEN]) for r in store.history(*table) if r["properties"].get("status") == "applied"]
    kept = set.intersection(*applied)
    assert len(applied) == 3 and {r.customer_unique_id for r in store.read_folders(*table, sorted(kept)).collect()} == set("cdef")
