"""Clean tables without repeated rows and keys; the rows are made up for the test."""

from strata.plans import dedupe, silver
from strata.sources.catalog import TableStore

SCHEMA = "order_id string, order_item_id string, price int"


def test_one_row_per_row_and_key(spark):
    rows = [("a", "1", 5), ("a", "1", 5), ("a", "1", None), ("a", "2", 5), ("b", None, 1), ("b", None, 2), ("b", None, 2)]
    parted = dedupe.without_repeats(spark.createDataFrame(rows, SCHEMA), ["order_id", "order_item_id"])
    found = sorted(parted.collect(), key=str)
    assert sorted(map(str, (tuple(r)[:3] for r in found if r.part == "kept"))) == sorted(map(str, [("a", "1", None), ("a", "2", 5), ("b", None, 1), ("b", None, 2)]))
    assert [tuple(r)[:3] for r in found if r.part == "conflicting"] == [("a", "1", 5)]
    again = dedupe.without_repeats(parted.where("part = 'kept'").drop("part"), ["order_id", "order_item_id"])
    assert again.count() == 4 and again.where("part <> 'kept'").count() == 0


def test_tables_are_written_and_counted(spark, data_dir, tmp_root):
    names = {"orders": "orders", "customers": "customers", "items": "order_items", "payments": "order_payments", "products": "products"}
    raw = {k: spark.read.parquet(f"{data_dir}/odd/shop_{v}.parquet") for k, v in names.items()}
    store = TableStore(spark, tmp_root)
    silver.build_silver(store, raw)
    for r in dedupe.deduplicate(store, raw["products"]).collect():
        kept, key = store.read("distinct", r.table_name), dedupe.KEYS[r.table_name]
        assert store.read("clean", r.table_name).count() == r.clean_rows == r.repeated_rows + r.conflicting_rows + r.kept_rows
        assert kept.count() == r.kept_rows and store.read("distinct", f"{r.table_name}_conflicts").count() == r.conflicting_rows
        if key:
            named = kept.dropna(subset=key)
            assert named.count() == named.select(*key).distinct().count()
