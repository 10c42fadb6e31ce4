"""Property tests of the customer history on random small order histories.

The generated rows are made up for the test: a few persons, orders on a handful of days (so
same-day moves happen), NULL and differently cased cities, repeated customer records and orders
without a purchase time. Each example checks the rebuilt dimension against the reference SQL and
against the history invariants, for several input partitionings.
"""


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import history, reports, silver
from strata.plans.history import DIM_CUSTOMERS_SQL
from tests.sqlcheck import assert_same

CITIES = ["Vale", "VALE", "Rio", None, "NA"]
ZIPS = ["01001", "1001", None]


@st.composite
def histories(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    orders, customers = [], []
    for i in range(n):
        person = draw(st.sampled_from(["p1", "p2", "p3"]))
        day = draw(st.integers(min_value=1, max_value=4))
        hour = draw(st.integers(min_value=0, max_value=2))
        ts = draw(st.sampled_from([f"2022-01-0{day} 0{hour}:00:00", None]))
        orders.append((f"o{i:02d}", f"c{i:02d}", "delivered", ts, None, "2022-02-01 00:00:00", None))
        for _ in range(draw(st.integers(min_value=1, max_value=2))):
            customers.append((f"c{i:02d}", person, draw(st.sampled_from(ZIPS)), draw(st.sampled_from(CITIES)), "S"))
    return orders, customers


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=histories())
def test_history_matches_sql_and_invariants(spark, tmp_path, data):
    orders, customers = data
    folder = str(tmp_path)
    raw_o = spark.createDataFrame(orders, ", ".join(f"{c} string" for c in silver.ORDER_COLUMNS))
    raw_c = spark.createDataFrame(customers, ", ".join(f"{c} string" for c in silver.CUSTOMER_COLUMNS))
    raw_o.write.mode("overwrite").parquet(f"{folder}/shop_orders.parquet")
    raw_c.write.mode("overwrite").parquet(f"{folder}/shop_customers.parquet")
    co, cc = silver.clean_orders(raw_o), silver.clean_customers(raw_c)
    for parts in (1, 3):
        dim = history.rebuild_dim_customers(co.repartition(parts), cc.repartition(parts), partitions=parts).checkpoint()
        assert_same(dim, folder, DIM_CUSTOMERS_SQL)
        audit = reports.history_audit(dim).first().asDict()
        assert {k: v for k, v in audit.items() if k not in ("persons", "versions")} == {
            "bad_current": 0, "bad_links": 0, "inverted": 0, "flag_mismatch": 0, "duplicate_keys": 0, "key_gaps": 0,
        }
        resolved = history.resolve_versions(co, cc, dim, partitions=parts)
        dated = co.filter("order_purchase_timestamp IS NOT NULL").join(cc.filter("customer_unique_id IS NOT NULL"), "customer_id")
        assert resolved.count() == dated.count()
