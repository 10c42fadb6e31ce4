"""Jobs of the incremental customer load: classification, closing, inserting, applying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import source
from strata.jobs.history import clean_inputs
from strata.jobs.common import fresh_store
from strata.plans import history, merge
from strata.plans.sqlparts import CLEAN_CTES, HISTORY_CTES, batch_chain_ctes, merge_ctes, with_ctes

DIM = ("gold", "dim_customers")
STAGING = ("gold", "stg_customer_changes")


def _start(spark, source_dir, label):
    """A fresh warehouse holding the rebuilt dimension, and the staged change batches."""
    store = fresh_store(spark, label)
    merge.publish_versions(store, *DIM, history.rebuild_dim_customers(*clean_inputs(spark, source_dir)))
    changes = source(spark, source_dir, "customer_change_batches")
    return store, changes


def _classified(spark, source_dir, batch_id, label, validate=False):
    store, changes = _start(spark, source_dir, label)
    dim = store.read(*DIM)
    classified = merge.classify_changes(dim, merge.batch_rows(changes, batch_id))
    if validate:
        merge.validate(classified)
    return store, dim, classified


def merge_match(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    _, _, c = _classified(spark, source_dir, batch_id, "merge_match")
    return c.select("customer_unique_id", "change_date", "action", "current_key")


def detect_attribute_change(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    _, _, c = _classified(spark, source_dir, batch_id, "detect_change")
    return merge.detect_changes(c)


def closed_version_join(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    _, _, c = _classified(spark, source_dir, batch_id, "closed_versions", validate=True)
    return merge.closed_versions(c)


def scd2_close_changed(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    _, dim, c = _classified(spark, source_dir, batch_id, "close_changed", validate=True)
    return merge.close_changed(dim, c)


def scd2_insert_new(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    _, dim, c = _classified(spark, source_dir, batch_id, "insert_new", validate=True)
    return merge.insert_new(c, merge.highest_key(dim))


def scd2_insert_successors(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    _, dim, c = _classified(spark, source_dir, batch_id, "insert_successors", validate=True)
    n_new = c.filter("action = 'new'").count()
    return merge.insert_successors(c, merge.highest_key(dim) + n_new)


def scd2_merge_increment(spark: SparkSession, source_dir: str, batch_id: int = 1) -> DataFrame:
    """Stage batch ``batch_id`` in the change table (created if absent) and apply it."""
    store, changes = _start(spark, source_dir, "merge_increment")
    store.ensure(*STAGING, merge.CHANGE_SCHEMA)
    store.append(merge.batch_rows(changes, batch_id), *STAGING)
    merge.apply_batch(store, *DIM, store.read(*STAGING), {"batch_id": batch_id})
    return store.read(*DIM)


def atomic_apply(spark: SparkSession, source_dir: str, batches: tuple[int, ...] = (1, 5)) -> DataFrame:
    """Apply the given batches in order, each all or nothing; a rejected batch raises inside
    and leaves the dimension as it was. Returns the dimension readers see afterwards."""
    store, changes = _start(spark, source_dir, "atomic_apply")
    for b in batches:
        try:
            merge.apply_batch(store, *DIM, merge.batch_rows(changes, b), {"batch_id": b})
        except merge.BatchRejected:
            pass
    return store.read(*DIM)


def scd2_apply_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every staged batch in batch order, skipping rejected ones; resumable."""
    store, changes = _start(spark, source_dir, "apply_batches")
    return merge.apply_batches(store, *DIM, changes)


def scd2_batch_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every staged batch, then list each batch with its outcome and rejection reason."""
    store, changes = _start(spark, source_dir, "batch_log")
    merge.apply_batches(store, *DIM, changes)
    return merge.batch_log(store, *DIM)


def staged_change_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged rows that make their batch fail, with the reason, from the quarantine table."""
    store, changes = _start(spark, source_dir, "rejects")
    merge.apply_batches(store, *DIM, changes)
    return store.ensure(DIM[0], merge.REJECTS, merge.BATCH_SCHEMA + ", reject_reason string")


# Reference SQL (DuckDB) for batch 1, which passes validation.
def _m(select, batch_id=1):
    return with_ctes(CLEAN_CTES, HISTORY_CTES, merge_ctes(batch_id), select=select)


MERGE_MATCH_SQL = _m("SELECT customer_unique_id, change_date, action, current_key FROM classified")
DETECT_ATTRIBUTE_CHANGE_SQL = _m("""
SELECT customer_unique_id, change_date, action = 'changed' AS changed FROM classified WHERE current_key IS NOT NULL""")
CLOSED_VERSION_JOIN_SQL = _m("""
SELECT customer_unique_id, change_date, current_key AS closed_key, customer_zip_code_prefix, customer_city, customer_state
FROM classified WHERE action = 'changed'""")
SCD2_CLOSE_CHANGED_SQL = _m("SELECT * FROM closed_dim")
SCD2_INSERT_NEW_SQL = _m("SELECT * FROM inserted_new")
SCD2_INSERT_SUCCESSORS_SQL = _m("SELECT * FROM inserted_successors")
SCD2_MERGE_INCREMENT_SQL = _m("""
SELECT * FROM closed_dim UNION ALL SELECT * FROM inserted_new UNION ALL SELECT * FROM inserted_successors""")


def _chain(batch_ids):
    ctes, final = batch_chain_ctes(batch_ids)
    return with_ctes(CLEAN_CTES, HISTORY_CTES, ctes, select=f"SELECT * FROM {final}")


# Batches are numbered 1 to 24 in the staging data; each is validated against the dimension
# left by the batches before it.
ATOMIC_APPLY_SQL = _chain([1, 5])
SCD2_APPLY_BATCHES_SQL = _chain(list(range(1, 25)))
