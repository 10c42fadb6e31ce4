"""Written-out results for values at the edges of their types."""

from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.expr import add_exact
from strata.functions.parse import parse_timestamp
from strata.operators.aggregates import halves, lower_medians


def test_sixtieth_second_is_no_time(spark):
    rows = [("2022-12-31 23:59:60",), (" 2022-12-31 23:59:59\n",), ("2022-02-30 00:00:00",)]
    found = spark.createDataFrame(rows, "t string").select(parse_timestamp("t").cast("string")).collect()
    assert [r[0] for r in found] == [None, "2022-12-31 23:59:59", None]


def test_sums_keep_nine_places_for_all_amounts(spark):
    most = Decimal("99999999999999999999999999999.999999999")
    cases = [
        (Decimal("0.1"), Decimal("0.2"), Decimal("0.3")),
        (Decimal("5e28"), Decimal("1.000000001"), Decimal("50000000000000000000000000001.000000001")),
        (Decimal("-5e28"), Decimal("0.5"), Decimal("-49999999999999999999999999999.5")),
        (Decimal("5e28"), Decimal("-5e28"), Decimal("0")),
        (most, Decimal("0.000000001"), None),
        (most, None, None),
    ]
    table = spark.createDataFrame([c[:2] for c in cases], "a decimal(38,9), b decimal(38,9)")
    assert [r[0] for r in table.select(add_exact("a", "b")).collect()] == [c[2] for c in cases]


def test_medians_tell_long_decimals_apart(spark):
    values = [Decimal(f"123456789012.00000000{i}") for i in (3, 1, 2)]
    table = spark.createDataFrame([(v, None) for v in values], "v decimal(38,9), w decimal(38,9)")
    assert tuple(lower_medians(table, {"m": "v", "n": "w"}).first()) == (values[2], None)
    assert tuple(halves(table, "v").first()) == ([values[1], values[2], values[0]], values[2])
    assert tuple(halves(table, "w").first()) == (None, None)
    many = spark.range(1, 101).select(F.col("id").cast("decimal(38,9)").alias("v"))
    assert tuple(halves(many, "v").first()) == ([1, 50, 100], 50)


def test_times_are_matched_once_and_of_any_valid_year(spark):
    rows = [("0004-2-29 1:2:3",), ("9999-12-31 23:59:59",), ("2022-01-01T00:00:00",), ("2022-01-01 24:00:00",), ("now",), ("",), (None,)]
    parsed = spark.createDataFrame(rows, "t string").select(parse_timestamp("t").cast("string").alias("t"))
    assert [r.t for r in parsed.collect()] == ["0004-02-29 01:02:03", "9999-12-31 23:59:59", None, None, None, None, None]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("regexp_extract") + plan.count("rlike") == 1
