"""CSV ingest, lineage, count gates and the snapshot table store."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import CountMismatch
from strata.plans import silver
from strata.sources.catalog import TableStore
from strata.sources.csv import ingest, read_raw_csv, with_lineage

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_keeps_text_and_nulls_tokens(spark, tmp_path):
    # Made-up export rows: quoted comma, doubled quotes, embedded line break, leading zeros.
    path = str(tmp_path / "shop_customers.csv")
    _write(path, 'id,zip,city\n1,01037,"Vale, ""Alto""\nNorte"\n2,NA,  São Paulo \n3,,null\n3,,null\n')
    rows = read_raw_csv(spark, path).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        ("1", "01037", 'Vale, "Alto"\nNorte'),
        ("2", None, "  São Paulo "),
        ("3", None, None),
        ("3", None, None),
    ]


def test_malformed_record_fails_and_keeps_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    good = str(tmp_path / "good")
    bad = str(tmp_path / "bad")
    import os

    os.makedirs(good)
    os.makedirs(bad)
    _write(f"{good}/t.csv", "a,b\n1,2\n3,4\n")
    _write(f"{bad}/t.csv", "a,b\n1,2,3\n")
    report = ingest(spark, good, ["t.csv"], store, "raw", AT).collect()
    assert [tuple(r) for r in report] == [("t.csv", "t", 2, 2)]
    with pytest.raises(Exception):
        ingest(spark, bad, ["t.csv"], store, "raw", AT)
    kept = store.read("raw", "t")
    assert kept.count() == 2
    assert set(kept.columns) == {"a", "b", "_ingested_at", "_source_file"}
    assert {r._source_file for r in kept.collect()} == {"t.csv"}


def test_lineage_stamp(spark):
    df = spark.createDataFrame([("x",), ("x",)], "v string")
    out = with_lineage(df, AT, "/some/folder/shop_customers.csv").collect()
    assert len(out) == 2
    assert {r._source_file for r in out} == {"shop_customers.csv"}
    assert {r._ingested_at for r in out} == {dt.datetime(2024, 1, 1)}


def test_failed_gate_keeps_old_table(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    old = spark.createDataFrame([("a",)], "v string")
    store.overwrite(old, "clean", "t")
    new = spark.createDataFrame([("b",), ("c",)], "v string")
    with pytest.raises(CountMismatch, match="clean.t: expected 5 rows but staged 2 rows"):
        silver.gated_publish(store, new, 5, "clean", "t")
    assert [r.v for r in store.read("clean", "t").collect()] == ["a"]
    silver.gated_publish(store, new, 2, "clean", "t")
    assert sorted(r.v for r in store.read("clean", "t").collect()) == ["b", "c"]


def test_overwrite_replaces_schema_ensure_and_append(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    store.overwrite(spark.createDataFrame([(1, 2.0)], "x int, y double"), "raw", "t")
    out = store.overwrite(spark.createDataFrame([("a",), ("a",)], "z string"), "raw", "t")
    assert out.columns == ["z"] and out.count() == 2
    empty = store.ensure("gold", "stg", "k string, d date")
    assert empty.count() == 0 and empty.columns == ["k", "d"]
    store.append(spark.createDataFrame([(dt.date(2020, 1, 1), "p")], "d date, k string"), "gold", "stg")
    kept = store.ensure("gold", "stg", "k string, d date")
    assert [tuple(r) for r in kept.collect()] == [("p", dt.date(2020, 1, 1))]


def test_partitioned_write_keeps_column_order_and_prunes(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    df = spark.createDataFrame(
        [("a", dt.date(2022, 11, 1), 2), ("b", dt.date(2022, 11, 1), 1), ("c", dt.date(2022, 12, 5), 3)],
        "id string, day date, k int",
    )
    store.publish(store.stage(df, "gold", "f", partition_by=["day"], sort_within=["k"]))
    back = store.read("gold", "f")
    assert back.columns == ["id", "day", "k"]
    ranged = back.filter(F.col("day").between(F.lit(dt.date(2022, 11, 1)), F.lit(dt.date(2022, 11, 30))))
    assert sorted(r.id for r in ranged.collect()) == ["a", "b"]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    empty = store.stage(df.limit(0), "gold", "e", partition_by=["day"])
    store.publish(empty)
    assert store.read("gold", "e").columns == ["id", "day", "k"]
    assert store.read("gold", "e").count() == 0


def test_tables_of_random_ids_are_packed(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    ids = spark.range(20000).select(F.md5(F.col("id").cast("string")).alias("id"))
    paths = store.stage(ids, "raw", "ids").paths
    size = sum(f.stat().st_size for p in paths for f in Path(p).glob("*.parquet"))
    assert size < 20000 * 24  # 32 hex digits hold 16 bytes
