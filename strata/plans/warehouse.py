"""The whole flow: raw CSV exports to the finished star schema.

Steps, each reading what the previous steps published: load the five CSV files into the raw
layer (lineage and count checks), build the clean layer behind its gates, rebuild the customer
dimension, overwrite the product dimension, and write the sales fact partitioned by purchase
date and clustered by customer key and product. The first failing step stops the run with its
error; tables published by earlier steps stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, history, merge, silver
from strata.session import checkpoint_dir
from strata.sources.catalog import TableStore
from strata.sources.csv import ingest

RAW_FILES = {
    "orders": "shop_orders.csv",
    "customers": "shop_customers.csv",
    "items": "shop_order_items.csv",
    "payments": "shop_order_payments.csv",
    "products": "shop_products.csv",
}
RAW, CLEAN, GOLD = "raw", "clean", "gold"


def write_fact(
    store: TableStore, fact: DataFrame, layer: str = GOLD, name: str = "fact_sales", dim_version: int | None = None
) -> DataFrame:
    """Write the fact with one folder per purchase date, clustered by customer key and product,
    and read it back with its column order. ``dim_version`` is the version of the customer dimension that
    its keys refer to."""
    snap = store.stage(fact, layer, name, partition_by=[gold.FACT_PARTITION], sort_within=gold.FACT_CLUSTER)
    store.publish(snap, state={"dim_version": dim_version})
    return store.read(layer, name)


def refresh_fact(store: TableStore, layer: str = GOLD, name: str = "fact_sales", dim: str = "dim_customers") -> list:
    """Point stored fact rows to the customer versions now valid on their purchase date.

    Looks only at versions closed since the fact was last written or refreshed: their rows from the closing
    date on belong to a later version of the same person. Only purchase dates with such rows are
    written again, in one commit; returns these dates.
    """
    seen, now = store.state(layer, name).get("dim_version"), store.commit_record(layer, dim)["version"]
    if seen == now:
        return []
    closed = store.read(layer, dim, merge.CLOSED, since=seen)
    ends = closed.select("customer_key", history.PERSON, F.col("valid_to").alias("ended"))
    fact, day = store.read(layer, name), F.col(gold.FACT_PARTITION)
    first = ends.agg(F.min("ended")).first()[0]
    dates = []
    if first is not None:
        moved = fact.where(day >= F.lit(first)).select("customer_key", day).join(ends, "customer_key").where(day >= F.col("ended"))
        dates = sorted(r[0] for r in moved.select(day).distinct().collect())
    if not dates:
        store.mark(layer, name, {"replaced_partitions": 0}, {"dim_version": now})
        return []
    later = store.read(layer, dim, merge.OPEN).unionByName(closed).select(
        history.PERSON, F.col("customer_key").alias("later_key"), "valid_from", "valid_to"
    )
    successors = ends.join(later, history.PERSON).where("valid_from >= ended").drop(history.PERSON, "ended")
    valid = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    rows = fact.where(day.isin(dates)).alias("f")
    pointed = rows.join(successors.alias("s"), (F.col("f.customer_key") == F.col("s.customer_key")) & valid, "left")
    key = F.coalesce("later_key", "f.customer_key").alias("customer_key")
    columns = [key if c == "customer_key" else F.col(f"f.{c}") for c in fact.columns]
    store.replace_partitions(pointed.select(*columns), layer, name, dates, gold.FACT_CLUSTER, {"dim_version": now})
    return dates


def build_gold(store: TableStore, clean_layer: str = CLEAN, gold_layer: str = GOLD) -> DataFrame:
    """Dimensions and fact from the published clean tables; returns the published fact."""
    read = lambda n: store.read(clean_layer, n)
    # The history and the fact both need the orders with their customer records: joined and stored once.
    checkpoint_dir(store.spark)
    joined = history.order_customers(read("clean_orders"), read("clean_customers"), *gold.ORDER_FACTS).checkpoint()
    dim_c = merge.publish_versions(store, gold_layer, "dim_customers", history.versions_of(history.dated_events(joined)))
    store.publish(store.stage(gold.dim_products(read("clean_products")), gold_layer, "dim_products"))
    fact = gold.fact_sales(
        joined, None, dim_c, read("clean_order_items"), store.read(gold_layer, "dim_products"), read("clean_order_payments"),
    )
    return write_fact(store, fact, gold_layer, dim_version=store.commit_record(gold_layer, "dim_customers")["version"])


def build_warehouse(
    spark: SparkSession,
    csv_folder: str,
    root: str,
    ingested_at: dt.datetime | None = None,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Run the whole flow from the CSV folder into the warehouse at ``root``; return the fact.

    ``single_line`` names the files without line breaks inside fields, which many tasks can read.
    """
    store = TableStore(spark, root)
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    ingest(spark, csv_folder, list(RAW_FILES.values()), store, RAW, ingested_at, single_line)
    raw = {k: store.read(RAW, f[:-4]) for k, f in RAW_FILES.items()}
    silver.build_silver(store, raw, CLEAN)
    return build_gold(store)
