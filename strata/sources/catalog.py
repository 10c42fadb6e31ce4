"""Layer tables stored as Parquet snapshots with an atomic commit record.

Every write goes to a new data folder. A table's content is named by its newest commit record, a
small JSON file created under ``_commits/`` by one rename, so a reader sees either the old or the
new content, never a mix, and a failed or rejected write leaves the table as it was. Appends add a
data folder to the list of the previous commit instead of rewriting rows. One writer per table is
assumed. Old data folders are kept, so a reader that already resolved an earlier snapshot keeps
working.

Two kinds of change leave most files alone. A table may be stored as named groups of folders (such as
open and closed versions), of which a commit replaces only some. And a table with a folder per partition
value may get new rows for some values: older folders of these values are then no longer read.

A commit's ``properties`` describe what it did. Its ``state`` is what later writers must know, such as the
highest key given so far; it stays until another commit replaces it or the table is overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Ids of random hex digits fill most of the tables; of the usual codecs, only this one packs them well.
COMPRESSION = "zstd"


class CommitConflict(RuntimeError):
    """Another writer committed the same table version first."""


class _Files:
    """Thin access to the Hadoop file system that Spark itself writes to."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path, fs = self._path(p)
        return bool(fs.exists(path))

    def list_names(self, p: str) -> list[str]:
        path, fs = self._path(p)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)]

    def read_text(self, p: str) -> str:
        path, fs = self._path(p)
        stream = fs.open(path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_exclusive(self, p: str, text: str) -> None:
        """Write ``text`` to a temporary file, then rename it to ``p``; fail if ``p`` exists."""
        path, fs = self._path(p)
        tmp = self._jvm.org.apache.hadoop.fs.Path(path.getParent(), f".tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(path) or not fs.rename(tmp, path):
            fs.delete(tmp, False)
            raise CommitConflict(f"{p} was committed by another writer")


@dataclass
class Snapshot:
    """A written, not yet published, table content."""

    store: "TableStore"
    layer: str
    name: str
    paths: list[str]
    schema: StructType
    partition_by: list[str] = field(default_factory=list)

    def read(self) -> DataFrame:
        return self.store._read_paths(self.paths, self.schema, self.partition_by, {})

    def count(self) -> int:
        return self.read().count()


class TableStore:
    """Tables addressed as ``layer.name`` under one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _Files(spark)

    # ----------------------------------------------------------------- locations and records
    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _commits(self, layer: str, name: str) -> list[int]:
        out = []
        for n in self._files.list_names(f"{self.location(layer, name)}/_commits"):
            if n.startswith("v") and n.endswith(".json"):
                out.append(int(n[1:-5]))
        return sorted(out)

    def commit_record(self, layer: str, name: str, version: int | None = None) -> dict | None:
        versions = self._commits(layer, name)
        if not versions:
            return None
        v = versions[-1] if version is None else version
        text = self._files.read_text(f"{self.location(layer, name)}/_commits/v{v:010d}.json")
        return json.loads(text)

    def history(self, layer: str, name: str) -> list[dict]:
        return [self.commit_record(layer, name, v) for v in self._commits(layer, name)]

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._commits(layer, name))

    # ----------------------------------------------------------------------------- reading
    def _read_paths(self, paths: Sequence[str], schema: StructType, partition_by: Sequence[str], replaced: dict):
        columns = [f.name for f in schema.fields]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if partition_by:
            frames = []
            for p in paths:
                frame = reader.option("basePath", p).parquet(p)
                if replaced.get(p):  # values whose rows stand in a later folder
                    value = F.col(partition_by[0])
                    later = [F.lit(v).cast(schema[partition_by[0]].dataType) for v in replaced[p]]
                    frame = frame.where(F.coalesce(~value.isin(later), F.lit(True)))
                frames.append(frame)
        else:
            frames = [reader.parquet(*paths)]
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        # A partitioned read moves the partition columns last; restore the stored order.
        return df.select(*columns)

    def _record(self, layer: str, name: str) -> dict:
        rec = self.commit_record(layer, name)
        if rec is None:
            raise FileNotFoundError(f"table {layer}.{name} does not exist under {self.root}")
        return rec

    def read(self, layer: str, name: str, group: str | None = None, since: int | None = None) -> DataFrame:
        """Read the published content of ``layer.name`` with its own schema and column order.

        ``group`` reads one group of folders only, and ``since`` only what that group gained after a version.
        """
        rec = self._record(layer, name)
        paths = rec["paths"] if group is None else rec["groups"].get(group, [])
        if since is not None:
            before = set(self.commit_record(layer, name, since).get("groups", {}).get(group, []))
            paths = [p for p in paths if p not in before]
        schema = StructType.fromJson(json.loads(rec["schema"]))
        return self._read_paths(paths, schema, rec.get("partition_by", []), rec.get("replaced", {}))

    def read_folders(self, layer: str, name: str, paths: Sequence[str]) -> DataFrame:
        """Read data folders with the table's schema, whether or not they are part of its content."""
        return self._read_paths(paths, StructType.fromJson(json.loads(self._record(layer, name)["schema"])), [], {})

    def state(self, layer: str, name: str) -> dict:
        """What the newest commit hands on to later writers."""
        return self._record(layer, name).get("state", {})

    # ----------------------------------------------------------------------------- writing
    def stage(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        range_partitions: int | None = None,
    ) -> Snapshot:
        """Write ``df`` once to a new, unpublished data folder and return it as a snapshot.

        With ``partition_by`` the rows are range-partitioned on the partition and sort columns
        (so a large partition value spreads over several tasks and files) and sorted within each
        task, which gives one folder per partition value with files clustered on ``sort_within``.
        """
        path = f"{self.location(layer, name)}/_data/{uuid.uuid4().hex}"
        partition_by, sort_within = list(partition_by), list(sort_within)
        writer_df = df
        if partition_by:
            keys = partition_by + sort_within
            if range_partitions:
                writer_df = writer_df.repartitionByRange(range_partitions, *keys)
            else:
                writer_df = writer_df.repartitionByRange(*keys)
            writer_df = writer_df.sortWithinPartitions(*keys)
        elif sort_within:
            writer_df = writer_df.sortWithinPartitions(*sort_within)
        writer = writer_df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return Snapshot(self, layer, name, [path], df.schema, partition_by)

    def stage_split(self, df: DataFrame, layer: str, name: str, by: str) -> dict[str, Snapshot]:
        """Write ``df`` once, unpublished, and return the rows of each value of the text column ``by`` as a
        snapshot of their own, without that column. Values that don't occur are missing."""
        path = f"{self.location(layer, name)}/_data/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(by).parquet(path)
        schema = df.drop(by).schema
        found = [n for n in self._files.list_names(path) if n.startswith(f"{by}=")]
        return {n[len(by) + 1 :]: Snapshot(self, layer, name, [f"{path}/{n}"], schema) for n in found}

    def publish(self, snapshot: Snapshot, properties: dict | None = None, state: dict | None = None) -> int:
        """Make a staged snapshot the table's content with one atomic commit record."""
        return self._commit(
            snapshot.layer, snapshot.name, snapshot.paths, snapshot.schema,
            snapshot.partition_by, properties or {}, state=state or {},
        )

    def publish_groups(
        self, layer: str, name: str, groups: dict[str, list[str]], schema: StructType, properties: dict, state: dict
    ) -> int:
        """Make the folders of all groups together the table's content with one atomic commit record."""
        paths = [p for found in groups.values() for p in found]
        return self._commit(layer, name, paths, schema, [], properties, state=state, groups=groups)

    def replace_partitions(
        self, df: DataFrame, layer: str, name: str, values: Sequence, sort_within: Sequence[str] = (), state: dict | None = None
    ) -> int:
        """Replace all rows of the partition ``values`` by ``df``, in one commit; other files stay as they are."""
        rec = self._record(layer, name)
        (column,) = rec["partition_by"]
        schema = StructType.fromJson(json.loads(rec["schema"]))
        new = self.stage(df.select(*[f.name for f in schema.fields]), layer, name, [column], sort_within)
        values = [str(v) for v in values]
        replaced = {p: sorted({*rec.get("replaced", {}).get(p, []), *values}) for p in rec["paths"]}
        properties = {"replaced_partitions": len(values)}
        return self._commit(
            layer, name, rec["paths"] + new.paths, schema, [column], properties, state={**rec.get("state", {}), **(state or {})}, replaced=replaced
        )

    def _commit(self, layer, name, paths, schema, partition_by, properties, state=None, **more) -> int:
        versions = self._commits(layer, name)
        version = (versions[-1] + 1) if versions else 1
        record = {
            "version": version,
            "paths": list(paths),
            "schema": schema.json(),
            "partition_by": list(partition_by),
            "properties": properties,
            "state": state or {},
            **more,
        }
        self._files.create_exclusive(
            f"{self.location(layer, name)}/_commits/v{version:010d}.json", json.dumps(record)
        )
        return version

    def overwrite(self, df: DataFrame, layer: str, name: str, **stage_args) -> DataFrame:
        """Create the table or replace all of its rows and its schema; return the new content."""
        snap = self.stage(df, layer, name, **stage_args)
        self.publish(snap)
        return self.read(layer, name)

    def ensure(self, layer: str, name: str, schema: StructType | str) -> DataFrame:
        """Create an empty table with ``schema`` if absent; an existing table is left as it is."""
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        if not self.exists(layer, name):
            self._commit(layer, name, [], schema, [], {"created_empty": True})
        return self.read(layer, name)

    def append(
        self, df: DataFrame, layer: str, name: str, properties: dict | None = None, state: dict | None = None
    ) -> DataFrame:
        """Add the rows of ``df`` to an existing table, matching columns by name.

        Existing data folders are referenced again by the new commit, never rewritten.
        """
        rec = self._record(layer, name)
        schema = StructType.fromJson(json.loads(rec["schema"]))
        if rec.get("partition_by") or rec.get("groups"):
            raise ValueError("append supports unpartitioned tables")
        missing = {f.name for f in schema.fields} - set(df.columns)
        if missing:
            raise ValueError(f"rows to append lack columns {sorted(missing)}")
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        path = f"{self.location(layer, name)}/_data/{uuid.uuid4().hex}"
        aligned.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        self._commit(layer, name, rec["paths"] + [path], schema, [], {"appended": path, **(properties or {})}, state={**rec.get("state", {}), **(state or {})})
        return self.read(layer, name)

    def mark(self, layer: str, name: str, properties: dict, state: dict | None = None) -> int:
        """Commit the current content again with new properties (for example a progress mark)."""
        rec = self._record(layer, name)
        schema = StructType.fromJson(json.loads(rec["schema"]))
        more = {k: rec[k] for k in ("groups", "replaced") if k in rec}
        state = {**rec.get("state", {}), **(state or {})}
        return self._commit(layer, name, rec["paths"], schema, rec.get("partition_by", []), properties, state=state, **more)
