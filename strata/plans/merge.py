"""Incremental loading of the type 2 customer dimension from staged address-change batches.

A batch holds the full new address of some persons with the day it takes effect. Applying it:

1. validate the whole batch first: no NULL person or date, no person twice, and no real change
   dated before the current version began; a rejected batch changes nothing;
2. classify each row against the person's *current* version: ``new`` (none), ``changed``
   (zip, city or state differ, NULL-safely) or ``unchanged``;
3. close changed current versions at the change date, add an open version for new persons,
   then one for changed persons; new keys continue after the highest key, new persons first,
   each group by person;
4. publish the new dimension with one atomic commit (all or nothing).

Successors come from this batch's changed rows only, so replaying a batch changes nothing.

The dimension's open and closed versions are stored apart. A batch meets the open versions in one
join, which at once writes those it leaves alone; everything after that is as large as the batch, and
closed versions are never read or written again. When several batches wait, the open versions of persons in
none of them are parted off once, before the first. The dimension's own commits remember the highest key
and which batches were handled, so each takes effect once however often a run stops and restarts.
Rows that make a batch fail go to a quarantine table, with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import any_differs
from strata.operators.ordered import dense_keys
from strata.plans.history import ADDRESS, PERSON
from strata.session import checkpoint_dir
from strata.sources.catalog import TableStore

CHANGE_COLUMNS = [PERSON, *ADDRESS, "change_date"]
CHANGE_SCHEMA = (
    "customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
    "customer_state string, change_date date"
)
BATCH_SCHEMA = "batch_id bigint, " + CHANGE_SCHEMA
OPEN, CLOSED, APPLIED = "open", "closed", "applied"
REJECTS = "rejected_changes"


class BatchRejected(ValueError):
    """A change batch failed validation; the dimension was left unchanged.

    ``rows`` holds the batch's offending rows with their ``reject_reason``.
    """

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def batch_rows(changes: DataFrame, batch_id: int) -> DataFrame:
    """The rows of one batch, in the staging table's columns."""
    return changes.filter(F.col("batch_id") == F.lit(batch_id)).select(*CHANGE_COLUMNS)


def classify_changes(dim: DataFrame, batch: DataFrame) -> DataFrame:
    """Each batch row with its person's current version and an ``action``.

    Adds ``current_key``, ``current_from`` and the current address (``current_<col>``), NULL
    when the person has no current version (a NULL person never matches).
    """
    current = dim.filter(F.col("valid_to").isNull()).select(
        PERSON,
        F.col("customer_key").alias("current_key"),
        F.col("valid_from").alias("current_from"),
        *[F.col(c).alias(f"current_{c}") for c in ADDRESS],
    )
    joined = batch.join(current, PERSON, "left")
    differs = any_differs([F.col(c) for c in ADDRESS], [F.col(f"current_{c}") for c in ADDRESS])
    action = F.when(F.col("current_key").isNull(), F.lit("new")).when(differs, F.lit("changed")).otherwise(F.lit("unchanged"))
    return joined.withColumn("action", action)


def batch_stats(classified: DataFrame) -> dict:
    """Validation counts and rows per action of a classified batch, in one aggregation."""
    per_person = classified.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("change_date").isNull(), 1)).alias("null_date"),
        F.count(
            F.when((F.col("action") == "changed") & (F.col("change_date") < F.col("current_from")), 1)
        ).alias("back_dated"),
        F.count(F.when(F.col("action") == "new", 1)).alias("new"),
        F.count(F.when(F.col("action") == "changed", 1)).alias("changed"),
        F.count(F.when(F.col("action") == "unchanged", 1)).alias("unchanged"),
    )
    row = per_person.agg(
        F.coalesce(F.sum(F.when(F.col(PERSON).isNull(), F.col("n"))), F.lit(0)).alias("null_person"),
        F.count(F.when(F.col(PERSON).isNotNull() & (F.col("n") > 1), 1)).alias("repeated"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("null_date", "back_dated", "new", "changed", "unchanged")],
    ).first()
    return {k: int(v) for k, v in row.asDict().items()}


def validate(classified: DataFrame, stats: dict | None = None) -> dict:
    """Raise ``BatchRejected`` if the batch has a NULL person or date, a person twice, or a real
    change dated before the current version's start; return the batch's counts otherwise."""
    stats = stats or batch_stats(classified)
    reasons = []
    if stats["null_person"]:
        reasons.append(f"{stats['null_person']} rows without a person")
    if stats["null_date"]:
        reasons.append(f"{stats['null_date']} rows without a change date")
    if stats["repeated"]:
        reasons.append(f"{stats['repeated']} persons occur more than once")
    if stats["back_dated"]:
        reasons.append(f"{stats['back_dated']} changes dated before the current version began")
    if reasons:
        raise BatchRejected("batch rejected: " + "; ".join(reasons), offending_rows(classified))
    return stats


def offending_rows(classified: DataFrame) -> DataFrame:
    """The batch rows that ``validate`` objects to, each with the first ``reject_reason`` that applies."""
    repeated = classified.groupBy(PERSON).count().where("count > 1").select(PERSON, F.lit(True).alias("repeated"))
    reason = (
        F.when(F.col(PERSON).isNull(), "null_person")
        .when(F.col("change_date").isNull(), "null_date")
        .when(F.col("repeated"), "repeated_person")
        .when((F.col("action") == "changed") & (F.col("change_date") < F.col("current_from")), "backdated")
    )
    rows = classified.join(repeated, PERSON, "left").select(*CHANGE_COLUMNS, reason.alias("reject_reason"))
    return rows.where(F.col("reject_reason").isNotNull())


def detect_changes(classified: DataFrame) -> DataFrame:
    """Batch rows that meet a current version, with ``changed`` true if the address differs."""
    return classified.filter(F.col("current_key").isNotNull()).select(
        PERSON, "change_date", (F.col("action") == "changed").alias("changed")
    )


def closed_versions(classified: DataFrame) -> DataFrame:
    """Changed batch rows with the key of the version they close and the new address."""
    return classified.filter(F.col("action") == "changed").select(
        PERSON, "change_date", F.col("current_key").alias("closed_key"), *ADDRESS
    )


def close_changed(dim: DataFrame, classified: DataFrame) -> DataFrame:
    """Every dimension row; current rows of changed persons end at the change date."""
    closing = classified.filter(F.col("action") == "changed").select(
        F.col("current_key").alias("customer_key"), F.col("change_date").alias("_close")
    )
    joined = dim.join(closing, "customer_key", "left")
    valid_to = F.when(F.col("_close").isNotNull(), F.col("_close")).otherwise(F.col("valid_to"))
    return joined.select(
        "customer_key", PERSON, *ADDRESS, "valid_from", valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _open_versions(rows: DataFrame, offset: int) -> DataFrame:
    return _as_open(dense_keys(rows.select(PERSON, *ADDRESS, "change_date"), [PERSON], "customer_key", offset=offset))


def _as_open(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "customer_key", PERSON, *ADDRESS, F.col("change_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
    )


def highest_key(dim: DataFrame) -> int:
    return int(dim.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0])


def insert_new(classified: DataFrame, offset: int) -> DataFrame:
    """Open versions for persons without a current version, keyed offset+1.. by person."""
    return _open_versions(classified.filter(F.col("action") == "new"), offset)


def insert_successors(classified: DataFrame, offset: int) -> DataFrame:
    """Open versions following each version this batch closes, keyed offset+1.. by person."""
    return _open_versions(classified.filter(F.col("action") == "changed"), offset)


def _part_open_versions(store: TableStore, layer: str, name: str, folders: list[str], batch: DataFrame) -> tuple[list[str], list[str]]:
    """Write the open versions in ``folders`` again, parted in one join: the folders of those of the batch's
    persons, and of all others."""
    opened, persons = store.read_folders(layer, name, folders), batch.select(F.col(PERSON).alias("_person")).distinct()
    marked = opened.join(persons, opened[PERSON] == F.col("_person"), "left")
    part = F.when(F.col("_person").isNull(), "alone").otherwise("met")
    written = store.stage_split(marked.withColumn("part", part).drop("_person"), layer, name, "part")
    return tuple(written[p].paths if p in written else [] for p in ("met", "alone"))


def publish_versions(store: TableStore, layer: str, name: str, dim: DataFrame, properties: dict | None = None, state: dict | None = None) -> DataFrame:
    """Replace the dimension whole by ``dim``, with open and closed versions stored apart."""
    part = F.when(F.col("valid_to").isNull(), OPEN).otherwise(CLOSED)
    written = store.stage_split(dim.withColumn("part", part), layer, name, "part")
    groups = {g: written[g].paths if g in written else [] for g in (OPEN, CLOSED)}
    highest = max((highest_key(w.read()) for w in written.values()), default=0)
    store.publish_groups(layer, name, groups, dim.schema, properties or {}, {"highest_key": highest, **(state or {})})
    return store.read(layer, name)


def _split_versions(store: TableStore, layer: str, name: str) -> dict:
    """The dimension's folders by group; a dimension stored in one piece is split first."""
    if "groups" not in store.commit_record(layer, name):
        publish_versions(store, layer, name, store.read(layer, name), {"status": "split"}, store.state(layer, name))
    return store.commit_record(layer, name)["groups"]


def _near_and_aside(opened: list[str], parted: tuple[list[str], list[str]] | None) -> tuple[list[str], list[str]]:
    """The folders of the open versions that a batch may meet, and of those that it can't.

    ``parted`` holds both as they were written before the first of several batches. They stand for the published
    folders until a commit takes them over; later commits replace only what a batch may meet.
    """
    near, aside = parted or ([], [])
    if not aside:
        return opened, []
    return [p for p in opened if p not in aside] if set(aside) <= set(opened) else near, aside


def apply_batch(
    store: TableStore, layer: str, name: str, batch: DataFrame, properties: dict | None = None, state: dict | None = None,
    parted: tuple[list[str], list[str]] | None = None,
) -> dict:
    """Apply one batch to ``layer.name`` all or nothing.

    All rows are written unpublished and become visible by one commit; if validation or any step fails, the
    cause is re-raised and readers keep the old dimension. ``state`` is kept with the dimension. ``parted`` are
    the open versions as parted once for several batches (see ``apply_batches``).
    """
    groups = _split_versions(store, layer, name)
    near, aside = _near_and_aside(groups[OPEN], parted)
    met, alone = _part_open_versions(store, layer, name, near, batch)
    checkpoint_dir(store.spark)
    classified = classify_changes(store.read_folders(layer, name, met), batch).checkpoint()
    stats = validate(classified)
    counts = {k: stats[k] for k in ("new", "changed", "unchanged")}
    done = {"status": "applied", "counts": counts, **(properties or {})}
    added = counts["new"] + counts["changed"]
    if not added:
        store.mark(layer, name, done, state)
        return done

    before = store.state(layer, name)
    action = F.col("action")
    old = lambda rows, end, part: rows.select(
        F.col("current_key").alias("customer_key"), PERSON, *[F.col(f"current_{c}").alias(c) for c in ADDRESS],
        F.col("current_from").alias("valid_from"), end.cast("date").alias("valid_to"), F.lit(part == OPEN).alias("is_current"), F.lit(part).alias("part"),
    )
    order = F.when(action == "new", 0).otherwise(1)
    opened = classified.where(action != "unchanged").select(order.alias("_group"), PERSON, *ADDRESS, "change_date")
    keyed = dense_keys(opened, ["_group", PERSON], "customer_key", offset=before["highest_key"])
    written = store.stage_split(
        old(classified.where(action == "changed"), F.col("change_date"), CLOSED)
        .unionByName(old(classified.where(action == "unchanged"), F.lit(None), OPEN))
        .unionByName(_as_open(keyed).withColumn("part", F.explode(F.array(F.lit(OPEN), F.lit(APPLIED))))),
        layer, name, "part",
    )
    closed = written[CLOSED].paths if CLOSED in written else []
    groups = {OPEN: aside + alone + written[OPEN].paths, CLOSED: groups[CLOSED] + closed}
    applied = before.get(APPLIED, []) + written[APPLIED].paths
    state = {**before, **(state or {}), "highest_key": before["highest_key"] + added, APPLIED: applied}
    store.publish_groups(layer, name, groups, written[OPEN].schema, done, state)
    return done


def applied_changes(store: TableStore, layer: str, name: str) -> DataFrame:
    """The version that each applied change opened, as it was then; kept beside the dimension for rebuilds."""
    return store.read_folders(layer, name, store.state(layer, name).get(APPLIED, []))


def _handled(store: TableStore, layer: str, name: str) -> list[list[int]]:
    """Ranges (first, last) of the batch ids applied or rejected so far."""
    return store.state(layer, name).get("handled", [])


def _and_handled(ranges: list[list[int]], batch_id: int) -> dict:
    joined = []
    for first, last in sorted([*ranges, [batch_id, batch_id]]):
        if joined and first <= joined[-1][1] + 1:
            joined[-1][1] = max(last, joined[-1][1])
        else:
            joined.append([first, last])
    return {"handled": joined}


def last_processed_batch(store: TableStore, layer: str, name: str) -> int | None:
    """Highest batch id applied or rejected so far."""
    return max((last for _, last in _handled(store, layer, name)), default=None)


def waiting_batches(store: TableStore, layer: str, name: str, changes: DataFrame) -> list[int]:
    """Ids of the staged batches that were neither applied nor rejected, ascending; NULL isn't one."""
    batch = F.col("batch_id")
    rows = changes.select(batch).where(batch.isNotNull())
    for first, last in _handled(store, layer, name):
        rows = rows.where((batch < first) | (batch > last))
    return [int(r[0]) for r in rows.distinct().orderBy(batch).collect()]


def handle_batch(
    store: TableStore, layer: str, name: str, changes: DataFrame, batch_id: int, parted: tuple[list[str], list[str]] | None = None
) -> dict:
    """Apply batch ``batch_id`` of ``changes`` and record it as handled.

    If it is rejected, its offending rows are added to the quarantine table ``rejected_changes``, the
    dimension stays as it was, and the cause is raised.
    """
    state = _and_handled(_handled(store, layer, name), batch_id)
    try:
        return apply_batch(store, layer, name, batch_rows(changes, batch_id), {"batch_id": batch_id}, state, parted)
    except BatchRejected as cause:
        store.ensure(layer, REJECTS, BATCH_SCHEMA + ", reject_reason string")
        # After a stop between the two commits, the rows are there already.
        if store.commit_record(layer, REJECTS)["properties"].get("batch_id") != batch_id:
            store.append(cause.rows.withColumn("batch_id", F.lit(batch_id)), layer, REJECTS, {"batch_id": batch_id})
        store.mark(layer, name, {"batch_id": batch_id, "status": "rejected", "reason": str(cause)}, state)
        raise


def apply_batches(store: TableStore, layer: str, name: str, changes: DataFrame) -> DataFrame:
    """Apply every batch not handled yet in ascending ``batch_id`` order, going on after rejected ones.

    A run stopped after any batch resumes with the next one: no batch is applied twice and none is
    skipped. Rows with a NULL batch id are ignored. The open versions of persons in none of several batches are
    set aside once, so that each batch reads and writes only those of persons in some batch.
    """
    waiting, parted = waiting_batches(store, layer, name, changes), None
    if len(waiting) > 1:
        opened = _split_versions(store, layer, name)[OPEN]
        parted = _part_open_versions(store, layer, name, opened, changes.where(F.col("batch_id").isin(waiting)))
    for batch_id in waiting:
        try:
            handle_batch(store, layer, name, changes, batch_id, parted)
        except BatchRejected:
            pass
    return store.read(layer, name)


def merge_staged(store: TableStore, layer: str, name: str, staging: str) -> list[dict]:
    """Apply what was added to the staging table ``layer.staging`` since the last run.

    The staging table keeps its rows. A rejected batch ends the run with its cause; it counts as handled, so
    the next run goes on behind it. Returns the outcome of each batch, none if nothing waits.
    """
    changes = store.ensure(layer, staging, BATCH_SCHEMA)
    return [handle_batch(store, layer, name, changes, b) for b in waiting_batches(store, layer, name, changes)]


def batch_log(store: TableStore, layer: str, name: str) -> DataFrame:
    """One row per processed batch: version, batch_id, status and reason."""
    rows = [
        (r["version"], r["properties"].get("batch_id"), r["properties"].get("status"), r["properties"].get("reason"))
        for r in store.history(layer, name)
        if r["properties"].get("batch_id") is not None
    ]
    return store.spark.createDataFrame(rows, "version bigint, batch_id bigint, status string, reason string")
