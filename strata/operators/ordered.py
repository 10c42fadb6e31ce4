"""Ordered scans over a global sort order without routing a key's rows through one task.

Per-key windows (``Window.partitionBy(key)``) put every row of a key into one task, so one hot key
(a person with a third of all orders) becomes one huge task. The operators here instead
range-partition rows on the full sort order, so every partition is a contiguous, balanced slice
of the order however the keys are distributed. Each slice is processed with ordinary window
functions, the local results are checkpointed once (so the sampled range boundaries cannot move
between the passes), and a summary with one row per slice (its first and last rows, its size)
carries what crosses slice borders. That summary is bounded by the number of slices, which the
caller chooses, so it is broadcast back with a proven size bound.

Building blocks:
  * ``dense_keys``       row numbers 1..N (plus an offset) over a total order
  * ``with_next``        next row's value within a key, and row numbers, in one pass
  * ``islands``          gaps-and-islands: run starts, run numbers and the previous value per key
  * ``as_of_join``       attach to each event the version valid on its date (no pair explosion)
  * ``rank_select``      exact value at a given cumulative rank, per group, over (value, count)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.expr import any_differs
from strata.session import checkpoint_dir, shuffle_partitions

PART = "_part"
POS = "_pos"


def _asc(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


TIE = "_tie"


def _slices(df: DataFrame, order: Sequence[Column], partitions: int | None, tie: Column | None = None) -> tuple[DataFrame, list[Column]]:
    """Range-partition on ``order`` plus a last key, and tag each row with its slice.

    Rows equal on ``order`` are interchangeable for every scan here. By default the last key is random: it
    changes no result, but lets the range partitioner split a huge run of equal rows (many copies of one
    record) over several slices. Such rows are stored before they are dealt out, so that a task that
    runs again reads the same keys and can't put a row on the other side of a border. Scans whose order
    is already unique, or whose ties differ in other columns, pass a ``tie`` that the row itself gives, and
    nothing is stored. Returns the rows and the full order that windows inside a slice must use.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    full = list(order) + [F.col(TIE).asc()]
    tied = _materialize(df.withColumn(TIE, F.rand(7))) if tie is None else df.withColumn(TIE, tie)
    return tied.repartitionByRange(n, *full).withColumn(PART, F.spark_partition_id()), full


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared checkpoint folder (reliable, survives lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _slice_window(order: Sequence[Column]) -> Window:
    return Window.partitionBy(PART).orderBy(*order)


_RUN = (Window.unboundedPreceding, Window.currentRow)
_BEFORE = (Window.unboundedPreceding, -1)


def dense_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    offset: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = offset + row number over ``order`` (which must be a total order).

    Equals ``row_number() over (order by ...)`` plus the offset, without a single-partition
    window: each range slice numbers its rows locally and adds the sizes of earlier slices.
    """
    return with_next(df, None, order, None, None, number=name, offset=offset, partitions=partitions)


def with_next(
    df: DataFrame,
    key: str | None,
    order: Sequence[str | Column],
    value: str | None,
    next_name: str | None,
    number: str | None = None,
    offset: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """For each row, the ``value`` of the next row of the same ``key`` in ``order`` (NULL for a
    key's last row), and optionally a dense row number over the whole order.

    ``order`` is the order within a key and must be total; rows are globally ordered by ``key`` then
    ``order``.
    """
    full = ([F.col(key).asc_nulls_first()] if key else []) + [_asc(c) for c in order]
    sliced, full = _slices(df, full, partitions, F.lit(0))
    w = _slice_window(full)
    local = sliced.withColumn(POS, F.row_number().over(w))
    if value is not None:
        nxt = F.struct(F.col(key).alias("k"), F.col(value).alias("v"))
        local = local.withColumn("_lead", F.lead(nxt).over(w))
    local = _materialize(local)

    aggs = [F.max(POS).alias("_n")]
    if value is not None:
        aggs.append(F.min_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), POS).alias("_first"))
    summary = local.groupBy(PART).agg(*aggs)
    sw = Window.orderBy(PART)
    summary = summary.withColumn("_base", F.coalesce(F.sum("_n").over(sw.rowsBetween(*_BEFORE)), F.lit(0)))
    if value is not None:
        summary = summary.withColumn("_succ", F.lead("_first").over(sw))
    summary = summary.drop("_first")

    out = local.join(F.broadcast(summary), PART)
    helpers = [PART, POS, TIE, "_n", "_base"]
    if value is not None:
        nxt_row = F.when(F.col(POS) == F.col("_n"), F.col("_succ")).otherwise(F.col("_lead"))
        out = out.withColumn("_nx", nxt_row).withColumn(
            next_name, F.when(F.col("_nx.k").eqNullSafe(F.col(key)), F.col("_nx.v"))
        )
        helpers += ["_lead", "_succ", "_nx"]
    if number is not None:
        off = offset if isinstance(offset, Column) else F.lit(offset)
        out = out.withColumn(number, (off + F.col("_base") + F.col(POS)).cast("bigint"))
    return out.drop(*helpers)


def islands(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    tracked: Sequence[str],
    start_name: str = "version_start",
    island_name: str = "island",
    previous_prefix: str = "previous_",
    partitions: int | None = None,
) -> DataFrame:
    """Gaps and islands per ``key`` along ``order``.

    Adds ``start_name`` (1 on a key's first row or when any ``tracked`` value differs from the
    previous row's, comparing NULL-safely, else 0), ``island_name`` (running sum of the starts
    within the key, so the first island is 1) and ``previous_<col>`` for each tracked column
    (NULL on a key's first row). ``order`` must make the order within a key total.
    """
    full = [F.col(key).asc_nulls_first()] + [_asc(c) for c in order]
    sliced, full = _slices(df, full, partitions)
    w = _slice_window(full)
    run = w.rowsBetween(*_RUN)
    row = F.struct(F.col(key).alias("k"), *[F.col(c).alias(c) for c in tracked])

    local = sliced.select(
        "*", F.lag(row).over(w).alias("_prev"), F.row_number().over(w).alias(POS)
    )
    pstart = F.col("_prev").isNull() | ~F.col("_prev.k").eqNullSafe(F.col(key))
    changed = any_differs([F.col(f"_prev.{c}") for c in tracked], [F.col(c) for c in tracked])
    local = (
        local.withColumn("_ps", pstart.cast("int"))
        .withColumn("_f", (pstart | changed).cast("int"))
        .withColumn("_cum", F.sum("_f").over(run))
        .withColumn("_scum", F.max(F.when(F.col("_ps") == 1, F.col("_cum"))).over(run))
        .withColumn("_spos", F.max(F.when(F.col("_ps") == 1, F.col(POS))).over(run))
    )
    local = _materialize(local)

    # One row per slice: its first row, and its last row with the running values there.
    summary = local.groupBy(PART).agg(
        F.min_by(row, POS).alias("_first"),
        F.max_by(F.struct(row.alias("row"), "_cum", "_scum", "_spos"), POS).alias("_last"),
    )
    sw = Window.orderBy(PART)
    summary = summary.withColumn("_carry", F.lag("_last.row").over(sw))
    ps1 = F.col("_carry").isNull() | ~F.col("_carry.k").eqNullSafe(F.col("_first.k"))
    f1 = ps1 | any_differs([F.col(f"_carry.{c}") for c in tracked], [F.col(f"_first.{c}") for c in tracked])
    summary = summary.withColumn("_ps1", ps1).withColumn("_f1", f1.cast("int"))
    summary = summary.withColumn("_adj", 1 - F.col("_f1"))
    # Island number of each slice's last row: local if the key started inside the slice,
    # otherwise the previous slice's value plus the starts seen in this slice.
    real = (F.col("_last._spos") > 1) | F.col("_ps1")
    summary = (
        summary.withColumn("_real", real)
        .withColumn("_L", F.col("_last._cum") - F.col("_last._scum") + 1)
        .withColumn("_D", F.col("_last._cum") - F.col("_adj"))
        .withColumn("_g", F.sum(F.col("_real").cast("int")).over(sw.rowsBetween(*_RUN)))
    )
    gw = Window.partitionBy("_g").orderBy(PART)
    summary = summary.withColumn(
        "_island_last",
        F.first("_L").over(gw) + F.sum(F.when(~F.col("_real"), F.col("_D")).otherwise(0)).over(gw.rowsBetween(*_RUN)),
    ).withColumn("_carry_island", F.lag("_island_last").over(sw))
    summary = summary.select(PART, "_carry", "_ps1", "_f1", "_adj", "_carry_island")

    out = local.join(F.broadcast(summary), PART)
    first = F.col(POS) == 1
    real_row = (F.col("_spos") > 1) | F.col("_ps1")
    out = out.withColumn(start_name, F.when(first, F.col("_f1")).otherwise(F.col("_f")).cast("int"))
    out = out.withColumn(
        island_name,
        F.when(real_row, F.col("_cum") - F.col("_scum") + 1)
        .otherwise(F.col("_carry_island") + F.col("_cum") - F.col("_adj"))
        .cast("bigint"),
    )
    out = out.withColumn("_pv", F.when(first, F.col("_carry")).otherwise(F.col("_prev")))
    same = F.col("_pv.k").eqNullSafe(F.col(key))
    for c in tracked:
        out = out.withColumn(f"{previous_prefix}{c}", F.when(same, F.col(f"_pv.{c}")))
    return out.drop(
        PART, POS, TIE, "_prev", "_ps", "_f", "_cum", "_scum", "_spos",
        "_carry", "_ps1", "_f1", "_adj", "_carry_island", "_pv",
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_date: str,
    valid_from: str,
    valid_to: str,
    version_order: str,
    version_cols: Sequence[str],
    partitions: int | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Attach to each event the version of its ``key`` valid on ``event_date``.

    A version is valid on ``d`` when ``valid_from <= d < valid_to`` (a NULL ``valid_to`` is
    open). Events without a valid version are dropped, or with ``keep_unmatched`` get NULL version
    columns; so do events without a key or date. Versions of one key
    must not overlap, as in a type 2 dimension; on equal ``valid_from`` the one later in
    ``version_order`` wins, which is the one whose interval is not empty.

    Instead of pairing every event with every version of its key, events and versions are merged
    into one order (key, date, versions first) and each event carries forward the latest version
    before it, so the work is linear in rows and a hot key is spread over many slices.
    """
    vcols = list(dict.fromkeys([version_order, valid_from, valid_to, *version_cols]))
    vstruct = F.struct(F.col(key).alias("k"), *[F.col(c).alias(c) for c in vcols])
    ev = events.withColumns({"_k": F.col(key), "_d": F.col(event_date), "_kind": F.lit(1), "_vo": F.lit(None).cast(versions.schema[version_order].dataType)})
    vs = versions.select(
        F.col(key).alias("_k"), F.col(valid_from).alias("_d"), F.lit(0).alias("_kind"),
        F.col(version_order).alias("_vo"), vstruct.alias("_v"),
    )
    ev = ev.withColumn("_v", F.lit(None).cast(vs.schema["_v"].dataType))
    merged = ev.unionByName(vs, allowMissingColumns=True)

    full = [F.col(c).asc_nulls_first() for c in ("_k", "_d", "_kind", "_vo")]
    # Events of one key and day may be many; they are told apart by their other columns.
    sliced, full = _slices(merged, full, partitions, F.xxhash64(*events.columns))
    w = _slice_window(full)
    local = sliced.select(
        "*",
        F.last("_v", ignorenulls=True).over(w.rowsBetween(*_RUN)).alias("_c"),
        F.row_number().over(w).alias(POS),
    )
    local = _materialize(local)

    lasts = local.filter(F.col("_v").isNotNull()).groupBy(PART).agg(F.max_by("_v", POS).alias("_lastv"))
    parts = local.select(PART).distinct()
    sw = Window.orderBy(PART)
    carry = (
        parts.join(lasts, PART, "left")
        .withColumn("_carry", F.last("_lastv", ignorenulls=True).over(sw.rowsBetween(*_BEFORE)))
        .select(PART, "_carry")
    )
    out = local.filter(F.col("_kind") == 1).join(F.broadcast(carry), PART)
    out = out.withColumn("_r", F.coalesce(F.col("_c"), F.col("_carry")))
    keep = (
        F.col("_r").isNotNull()
        & (F.col("_r.k") == F.col("_k"))
        & (F.col("_d") >= F.col(f"_r.{valid_from}"))
        & (F.col(f"_r.{valid_to}").isNull() | (F.col("_d") < F.col(f"_r.{valid_to}")))
    )
    if keep_unmatched:
        out = out.withColumns({c: F.when(F.coalesce(keep, F.lit(False)), F.col(f"_r.{c}")) for c in version_cols})
    else:
        out = out.filter(keep).withColumns({c: F.col(f"_r.{c}") for c in version_cols})
    return out.drop("_k", "_d", "_kind", "_vo", "_v", "_c", POS, PART, TIE, "_carry", "_r")


def rank_select(
    counts: DataFrame,
    group: str,
    value: str,
    count: str,
    ranks: DataFrame,
    rank: str,
    partitions: int | None = None,
) -> DataFrame:
    """Exact order statistics from (group, value, count) rows.

    ``counts`` holds each distinct ``value`` of a ``group`` with its multiplicity. ``ranks``
    holds (group, rank) targets, 1-based in ascending value order. Returns (group, rank, value)
    with the smallest value whose cumulative count reaches the rank. The sort is a range-
    partitioned global order, so no group is ever gathered into one task.
    """
    full = [F.col(group).asc_nulls_first(), F.col(value).asc_nulls_first()]
    # A slice may hold the end of one group and the start of the next: count per group.
    sliced, full = _slices(counts.select(group, value, count), full, partitions, F.lit(0))
    w = Window.partitionBy(PART, group).orderBy(*full[1:])
    local = sliced.withColumn("_cum", F.sum(count).over(w.rowsBetween(*_RUN)))
    local = _materialize(local)
    totals = local.groupBy(PART, group).agg(F.sum(count).alias("_t"))
    bw = Window.partitionBy(group).orderBy(PART)
    totals = totals.withColumn("_base", F.coalesce(F.sum("_t").over(bw.rowsBetween(*_BEFORE)), F.lit(0)))
    located = local.join(F.broadcast(totals.drop("_t")), [PART, group]).withColumn(
        "_gcum", F.col("_base") + F.col("_cum")
    )
    hit = located.join(F.broadcast(ranks), group).filter(
        (F.col("_gcum") >= F.col(rank)) & (F.col("_gcum") - F.col(count) < F.col(rank))
    )
    return hit.select(group, rank, value)
