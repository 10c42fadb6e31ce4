"""Deduplicated copies of the clean tables.

Exports repeat rows, and sometimes repeat a key with other content; both multiply rows in the sales fact.
Each table is written once more with one row per distinct row and per key. Rows left out for their key go
to a quarantine table, and the clean tables stay as they are.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.expr import fill_constant
from strata.plans import silver
from strata.sources.catalog import TableStore

#: Columns that name a row. Payments have none, as different payments of an order can share a number.
KEYS = {
    "clean_orders": ["order_id"],
    "clean_customers": ["customer_id"],
    "clean_products": ["product_id"],
    "clean_order_items": ["order_id", "order_item_id"],
    "clean_order_payments": [],
}
KEPT, CONFLICTING = "kept", "conflicting"


def without_repeats(rows: DataFrame, key: list[str]) -> DataFrame:
    """The distinct rows, with ``part``: of those that share a key the smallest is kept, others conflict.

    Rows with a NULL in their key are all kept.
    """
    columns, rows = rows.columns, rows.distinct()
    if not key:
        return rows.withColumn("part", F.lit(KEPT))
    row, named = F.struct(*columns), reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in key))
    first = rows.where(named).groupBy(*key).agg(F.min(row).alias("first"))
    part = F.when(F.col("first").isNull() | row.eqNullSafe(F.col("first")), KEPT).otherwise(CONFLICTING)
    return rows.join(first, key, "left").select(*columns, part.alias("part"))


def deduplicate(store: TableStore, raw_products: DataFrame, clean_layer: str = "clean", layer: str = "distinct") -> DataFrame:
    """Write each clean table without repeats to ``layer``, and count what was left out.

    Products are compared before medians fill their gaps, so a measured value never equals a guessed one.
    """
    counts = []
    for name, key in KEYS.items():
        clean = store.read(clean_layer, name)
        if name == "clean_products":
            typed = silver.typed_products(raw_products).select(*silver.PRODUCT_COLUMNS)
            typed = typed.withColumn("product_category_name", fill_constant("product_category_name", silver.UNKNOWN_CATEGORY))
            parted = silver.with_medians(without_repeats(typed, key), typed, "part")
        else:
            parted = without_repeats(clean, key)
        written = store.stage_split(parted, layer, name, "part")
        rows = {part: written[part].count() if part in written else 0 for part in (KEPT, CONFLICTING)}
        for part, table in ((KEPT, name), (CONFLICTING, f"{name}_conflicts")):
            if part in written:
                store.publish(replace(written[part], name=table), {"rows": rows[part]})
            else:
                store.overwrite(clean.limit(0), layer, table)
        total = clean.count()
        counts.append((name, total, total - sum(rows.values()), rows[CONFLICTING], rows[KEPT]))
    schema = "table_name string, clean_rows bigint, repeated_rows bigint, conflicting_rows bigint, kept_rows bigint"
    return store.spark.createDataFrame(counts, schema)
