"""Raw CSV ingest: every column as text, missing-value tokens as NULL, lineage, count checks."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import MISSING_VALUE_TOKENS, null_tokens
from strata.operators.quality import check_counts
from strata.sources.catalog import TableStore


def read_raw_csv(
    spark: SparkSession,
    path: str,
    na_values: Iterable[str] = MISSING_VALUE_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read a headed CSV export with every column as text.

    Values are kept exactly (white space, case, leading zeros, accents, embedded line breaks);
    fields equal to a missing-value token become NULL. Quotes are doubled inside quoted fields.
    A record with too many or too few fields fails the read (``FAILFAST``) when it is parsed.
    ``multiline`` allows line breaks inside quoted fields; it makes each file one split, so
    turn it off for very large files that are known to hold none.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return null_tokens(df, df.columns, na_values)


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def with_lineage(df: DataFrame, ingested_at: dt.datetime, source_file: str) -> DataFrame:
    """Add ``_ingested_at`` (one UTC instant for the file) and ``_source_file`` (its base name)."""
    return df.withColumns(
        {
            "_ingested_at": F.lit(_utc(ingested_at)).cast("timestamp"),
            "_source_file": F.lit(posixpath.basename(source_file.rstrip("/"))),
        }
    )


def ingest_file(
    spark: SparkSession,
    store: TableStore,
    path: str,
    layer: str,
    ingested_at: dt.datetime,
    table_name: str | None = None,
    multiline: bool = True,
) -> dict:
    """Load one CSV file into ``layer.<table_name>`` and return its count report.

    The file is parsed once, during the write of an unpublished snapshot; the parsed record count
    is observed during that write and compared with the rows stored before the snapshot is
    published, so a mismatch or a malformed record leaves the previous table readable.
    """
    source_file = posixpath.basename(path.rstrip("/"))
    table_name = table_name or (source_file[:-4] if source_file.endswith(".csv") else source_file)
    parsed = Observation(f"parsed_{table_name}")
    raw = with_lineage(read_raw_csv(spark, path, multiline=multiline), ingested_at, source_file)
    observed = raw.observe(parsed, F.count(F.lit(1)).alias("rows"))
    try:
        snap = store.stage(observed, layer, table_name)
    except Exception as exc:
        raise RuntimeError(f"loading {source_file} failed: {exc}") from exc
    source_rows = int(parsed.get["rows"])
    loaded_rows = snap.count()
    check_counts(f"load of {source_file}", source_rows, loaded_rows, "parsed", "stored")
    store.publish(snap, {"source_file": source_file, "rows": loaded_rows})
    return {
        "source_file": source_file,
        "table_name": table_name,
        "source_rows": source_rows,
        "loaded_rows": loaded_rows,
    }


REPORT_SCHEMA = "source_file string, table_name string, source_rows bigint, loaded_rows bigint"


def ingest(
    spark: SparkSession,
    folder: str,
    files: Sequence[str],
    store: TableStore,
    layer: str,
    ingested_at: dt.datetime,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load each listed CSV file of ``folder`` into a raw table named after it (minus ``.csv``).

    Stops at the first failing file; files loaded before it stay replaced. Returns one report
    row per file with parsed and stored counts. Files named in ``single_line`` are known to have no
    line break inside a field, so that large ones are read by many tasks.
    """
    rows = [
        ingest_file(spark, store, f"{folder.rstrip('/')}/{f}", layer, ingested_at, multiline=f not in single_line)
        for f in files
    ]
    return spark.createDataFrame(
        [(r["source_file"], r["table_name"], r["source_rows"], r["loaded_rows"]) for r in rows], REPORT_SCHEMA
    )


def reconcile_load(
    spark: SparkSession,
    store: TableStore,
    path: str,
    layer: str,
    ingested_at: dt.datetime,
) -> DataFrame:
    """Load one CSV file and report (source_file, source_rows, loaded_rows, matches).

    The counts are compared before the table is published; on a mismatch or a malformed record
    the load raises naming the file and both counts, and the previous table stays.
    """
    r = ingest_file(spark, store, path, layer, ingested_at)
    return spark.createDataFrame(
        [(r["source_file"], r["source_rows"], r["loaded_rows"], r["source_rows"] == r["loaded_rows"])],
        "source_file string, source_rows bigint, loaded_rows bigint, matches boolean",
    )
