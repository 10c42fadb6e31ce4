"""Customer address history as a type 2 dimension, rebuilt from dated orders.

A person (``customer_unique_id``) orders under a new ``customer_id`` each time, and each order
carries the address at that time. Ordering a person's orders in time, a new *island* starts on
the first order and whenever the city differs from the previous order's (NULL-safe). Each
distinct (island, zip, state) is one version, valid from the UTC date of its first order until
the next version starts. Keys are dense, by person then version order.

All per-person work goes through range-partitioned ordered scans (``strata.operators.ordered``),
so a person with a large share of all orders is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import utc_date
from strata.operators.ordered import as_of_join, islands, with_next
from strata.plans.sqlparts import CLEAN_CTES, HISTORY_CTES, with_ctes

PERSON = "customer_unique_id"
ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]
TRACKED = ["customer_city"]
# Order of a person's events: purchase time, then order id, then address (NULLs first).
EVENT_ORDER = ["order_purchase_timestamp", "order_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
DIM_COLUMNS = [
    "customer_key", PERSON, *ADDRESS, "valid_from", "valid_to", "is_current",
]
DIM_SCHEMA = (
    "customer_key bigint, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string, valid_from date, valid_to date, is_current boolean"
)


def order_customers(clean_orders: DataFrame, clean_customers: DataFrame, *more: str) -> DataFrame:
    """Clean orders, with any ``more`` of their columns, joined to their customer records on customer_id
    (repeats multiply)."""
    return clean_orders.select("order_id", "customer_id", "order_purchase_timestamp", *more).join(
        clean_customers.select("customer_id", PERSON, *ADDRESS), "customer_id", "inner"
    )


def customer_events(clean_orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Dated customer events: orders with a purchase time, of records naming a person."""
    return dated_events(order_customers(clean_orders, clean_customers))


def dated_events(joined: DataFrame) -> DataFrame:
    """The dated customer events among orders joined to their customer records."""
    dated = joined.filter(F.col("order_purchase_timestamp").isNotNull() & F.col(PERSON).isNotNull())
    return dated.select(PERSON, "order_id", "order_purchase_timestamp", *ADDRESS)


def flag_islands(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Events with ``version_start`` (0/1), ``island`` and ``previous_customer_city``."""
    return islands(events, PERSON, EVENT_ORDER, TRACKED, partitions=partitions)


def collapse_islands(flagged: DataFrame) -> DataFrame:
    """One row per (person, island, zip, city, state) with its earliest event.

    ``first_purchase_date`` is the UTC date of the earliest purchase time; ``_first`` holds the
    earliest event's ordering fields, used to order versions.
    """
    first = F.min(F.struct(*[F.col(c) for c in EVENT_ORDER])).alias("_first")
    grouped = flagged.groupBy(PERSON, "island", *ADDRESS).agg(first)
    return grouped.withColumn("first_purchase_date", utc_date("_first.order_purchase_timestamp"))


def _version_order():
    return [F.col(f"_first.{c}").asc_nulls_first() for c in EVENT_ORDER]


def version_intervals(collapsed: DataFrame, number: str | None = "customer_key", partitions: int | None = None) -> DataFrame:
    """Versions with ``valid_from`` and ``valid_to`` (the next version's start, NULL for the
    last), and dense keys by person then version order."""
    v = collapsed.withColumn("valid_from", F.col("first_purchase_date"))
    return with_next(v, PERSON, _version_order(), "valid_from", "valid_to", number=number, partitions=partitions)


def scd2_from_history(
    events: DataFrame,
    key: str,
    ts: str,
    tracked: list[str],
    carried: list[str],
    tiebreak: list[str],
    key_name: str = "customer_key",
    attribute_order: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A type 2 dimension rebuilt from dated events of any entity.

    Per ``key``, events are ordered by ``ts`` then ``tiebreak`` (NULLs first). A new island
    starts on the first event and whenever a ``tracked`` value differs from the previous event's
    (NULL-safe). Each distinct (island, tracked and ``carried`` values) is one version, valid
    from the UTC date of its earliest event until the next version's start; ``key_name`` numbers
    versions 1..N by key, then version order.
    """
    order = [ts, *tiebreak]
    attrs = attribute_order or [*tracked, *carried]
    flagged = islands(events, key, order, tracked, partitions=partitions)
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    collapsed = flagged.groupBy(key, "island", *attrs).agg(first).withColumn("valid_from", utc_date(f"_first.{ts}"))
    versions = with_next(
        collapsed, key, [F.col(f"_first.{c}").asc_nulls_first() for c in order],
        "valid_from", "valid_to", number=key_name, partitions=partitions,
    )
    return versions.select(
        key_name, key, *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def versions_of(events: DataFrame, key_name: str = "customer_key", partitions: int | None = None) -> DataFrame:
    """The customer versions that dated events give: islands of equal city, one version per (island, zip,
    state), events ordered by purchase time, order id, then address."""
    return scd2_from_history(
        events,
        key=PERSON,
        ts="order_purchase_timestamp",
        tracked=TRACKED,
        carried=["customer_zip_code_prefix", "customer_state"],
        tiebreak=EVENT_ORDER[1:],
        key_name=key_name,
        attribute_order=ADDRESS,
        partitions=partitions,
    )


def rebuild_dim_customers(clean_orders: DataFrame, clean_customers: DataFrame, partitions: int | None = None) -> DataFrame:
    """The customer dimension rebuilt from the whole order history."""
    return versions_of(customer_events(clean_orders, clean_customers), partitions=partitions)


def current_versions(dim: DataFrame) -> DataFrame:
    """Each person's open version; ``is_current`` is derived from the NULL ``valid_to``."""
    return dim.filter(F.col("valid_to").isNull()).withColumn("is_current", F.lit(True)).select(*DIM_COLUMNS)


def versions_valid_on(dim: DataFrame, day) -> DataFrame:
    """Versions valid on ``day``: valid_from <= day < valid_to, a NULL valid_to being open."""
    d = F.lit(day).cast("date")
    return dim.filter((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))


def resolve_versions(
    clean_orders: DataFrame,
    clean_customers: DataFrame | None,
    dim: DataFrame,
    order_columns: list[str] | None = None,
    partitions: int | None = None,
    version_columns: tuple[str, ...] = ("customer_key",),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Each order (per matching customer record) with the customer version valid on the UTC date of its
    purchase.

    Orders without a customer record, purchase time or valid version drop; with ``keep_unmatched`` they
    stay, with NULL version columns. Returns ``order_id``, ``customer_unique_id``, ``order_purchase_date``,
    and the named columns of the version and the order. Without ``clean_customers``, the orders are joined to
    their customer records already (see ``order_customers``).
    """
    extra = [c for c in (order_columns or []) if c not in ("order_id", "customer_id", "order_purchase_timestamp")]
    events = clean_orders
    if clean_customers is not None:
        orders = clean_orders.select("order_id", "customer_id", "order_purchase_timestamp", *extra)
        events = orders.join(clean_customers.select("customer_id", PERSON), "customer_id", "left" if keep_unmatched else "inner")
    if not keep_unmatched:
        events = events.filter(F.col("order_purchase_timestamp").isNotNull() & F.col(PERSON).isNotNull())
    events = events.select("order_id", PERSON, utc_date("order_purchase_timestamp").alias("order_purchase_date"), *extra)
    versions = dim.select("customer_key", PERSON, *[c for c in version_columns if c != "customer_key"], "valid_from", "valid_to")
    return as_of_join(
        events, versions, PERSON, "order_purchase_date", "valid_from", "valid_to",
        "customer_key", list(version_columns), partitions=partitions, keep_unmatched=keep_unmatched,
    )


# Reference SQL (DuckDB) for the customer history.
DIM_CUSTOMERS_SQL = with_ctes(CLEAN_CTES, HISTORY_CTES, select="SELECT * FROM dim_customers")
