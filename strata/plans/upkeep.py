"""Keeping the customer history up to date while every version keeps its surrogate key.

Stored facts refer to versions by key, so a key must survive whatever happens to the history. A version
is known by its person, address and first day, and by its rank among versions that agree in these. Two
jobs build on that:

* ``load_orders`` extends the history by newly delivered orders, late ones included. Only persons with an
  order in the load are looked at again; a register keeps the key of every version ever seen.
* ``rebuild_with_changes`` rebuilds the history from all orders and puts the address changes that were
  merged meanwhile where they belong in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordered import dense_keys, islands, with_next
from strata.plans import history, merge
from strata.plans.history import ADDRESS, DIM_COLUMNS, PERSON
from strata.session import checkpoint_dir
from strata.sources.catalog import TableStore

VERSION = [PERSON, *ADDRESS, "valid_from"]
EVENTS, KEYS = "customer_events", "customer_version_keys"
EVENTS_SCHEMA = (
    "customer_unique_id string, order_id string, order_purchase_timestamp timestamp, "
    "customer_zip_code_prefix string, customer_city string, customer_state string"
)
KEYS_SCHEMA = (
    "customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
    "customer_state string, valid_from date, rank int, customer_key bigint"
)


def _ranked(versions: DataFrame, order: str) -> DataFrame:
    """Versions with their rank among those that agree in person, address and first day."""
    return versions.withColumn("rank", F.row_number().over(Window.partitionBy(*VERSION).orderBy(order)))


def with_kept_keys(versions: DataFrame, known: DataFrame, highest: int) -> tuple[DataFrame, DataFrame]:
    """Give known versions their old key and number the others after ``highest``, by ``position``.

    ``known`` has the columns of the key register. Returns the known and the new ones.
    """
    version = F.struct(*VERSION, "rank").alias("version")
    found = _ranked(versions, "position").withColumn("version", version)
    checkpoint_dir(found.sparkSession)
    found = found.join(known.select(version, "customer_key"), "version", "left").drop("version").checkpoint()
    fresh = dense_keys(found.where("customer_key is null").drop("customer_key"), ["position"], "customer_key", offset=highest)
    return found.where("customer_key is not null"), fresh


def load_orders(
    store: TableStore, layer: str, name: str, load: str, clean_orders: DataFrame, clean_customers: DataFrame
) -> DataFrame:
    """Extend the customer dimension by the orders of one load, and publish it.

    The result equals a rebuild from all orders loaded so far, but for the keys: these stay with their
    version for good, even if it vanishes and returns, and are never given twice. A load that was finished
    before changes nothing; one that was stopped halfway is carried on.
    """
    checkpoint_dir(store.spark)
    for table, schema in ((EVENTS, EVENTS_SCHEMA), (KEYS, KEYS_SCHEMA), (name, history.DIM_SCHEMA)):
        store.ensure(layer, table, schema)
    loads = store.state(layer, name).get("loads", [])
    if load in loads:
        return store.read(layer, name)
    written = lambda table: store.commit_record(layer, table)["properties"].get("load") == load
    if not written(EVENTS):
        store.append(history.customer_events(clean_orders, clean_customers), layer, EVENTS, {"load": load})

    # The persons come from the events just stored, so that orders and customers are read and joined once.
    added = store.commit_record(layer, EVENTS)["properties"]["appended"]
    persons = store.read_folders(layer, EVENTS, [added]).select(PERSON).distinct().checkpoint()
    of_persons = lambda df: df.join(persons, PERSON, "left_semi")
    versions = history.versions_of(of_persons(store.read(layer, EVENTS)), "position")
    highest = store.state(layer, KEYS).get("highest_key", 0)
    kept, fresh = with_kept_keys(versions, of_persons(store.read(layer, KEYS)), highest)
    if not written(KEYS):
        fresh = fresh.checkpoint()
        highest += fresh.count()
        store.append(fresh, layer, KEYS, {"load": load}, {"highest_key": highest})
    others = store.read(layer, name).join(persons, PERSON, "left_anti")
    dim = others.select(*DIM_COLUMNS).unionByName(kept.select(*DIM_COLUMNS)).unionByName(fresh.select(*DIM_COLUMNS))
    return merge.publish_versions(store, layer, name, dim, {"load": load}, {"highest_key": highest, "loads": [*loads, load]})


def rebuild_with_changes(store: TableStore, layer: str, name: str, clean_orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Rebuild the stored customer dimension from all orders without losing merged address changes.

    A person's versions from orders and the changes applied to them are put in one line by date (orders
    first within a day, changes in the order they were merged), and what repeats the address before it is
    dropped. Versions the dimension had already keep their key.
    """
    state = store.state(layer, name)
    entry = lambda df, kind, place: df.select(PERSON, *ADDRESS, "valid_from", F.lit(kind).alias("kind"), F.col(place).alias("place"))
    versions = history.versions_of(history.customer_events(clean_orders, clean_customers), "position")
    changes = merge.applied_changes(store, layer, name)  # their keys grow with each merge
    entries = entry(versions, 0, "position").unionByName(entry(changes, 1, "customer_key"))

    order = ["valid_from", "kind", "place"]
    moves = islands(entries, PERSON, order, ADDRESS).where("version_start = 1").select(PERSON, *ADDRESS, *order)
    line = with_next(moves, PERSON, order, "valid_from", "valid_to", number="position")
    line = line.withColumn("is_current", F.col("valid_to").isNull())
    known = _ranked(store.read(layer, name), "customer_key")
    kept, fresh = with_kept_keys(line, known, state["highest_key"])
    dim = kept.select(*DIM_COLUMNS).unionByName(fresh.select(*DIM_COLUMNS))
    return merge.publish_versions(store, layer, name, dim, {"status": "rebuilt"}, {k: v for k, v in state.items() if k != "highest_key"})
