"""Trie of conversations that begin alike, with totals over each node's subtree.

A node is a distinct sequence of first turns. Its key is a pair of running hashes over these turns, taken in
one scan of the turns in order, so that one long conversation may spread over many tasks.

Nodes with the same conversations under them form a path, which is handled as one. Subtree totals are
summed by time-forward processing: paths are sorted by reverse level order, and each sends its total
to its parent through a priority queue, which holds it until the scan arrives there. With N turns, a node
is called a trunk node if more than sqrt(N) conversations pass it; there are at most sqrt(N) of these. What
hangs below the trunk are subtrees of at most sqrt(N) conversations each. They are dealt out as shards and
summed first; the totals of the shards' roots are then summed up the trunk in the same way.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from heapq import heappop, heappush
from math import isqrt
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_root, shuffle_partitions

_BASES = [0x9E3779B97F4A7C17, 0xD6E8FEB86659FD93]
_MASK = (1 << 64) - 1
NODE = ["depth", "a", "b"]


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` in memory.

    More are moved to sorted runs in unnamed files of the task, which vanish with it.
    """

    def __init__(self, limit: int = 1 << 18):
        self.limit, self.items, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        if len(self.items) >= self.limit:
            run = self._stored(sorted(self.items))
            heappush(self.runs, (next(run), id(run), run))
            self.items = []
        heappush(self.items, item)

    @staticmethod
    def _stored(items: list[tuple]) -> Iterator[tuple]:
        file = TemporaryFile()
        for first in range(0, len(items), 4096):
            pickle.dump(items[first : first + 4096], file)
        end = file.tell()
        file.seek(0)

        def read():
            with file:
                while file.tell() < end:
                    yield from pickle.load(file)

        return read()

    def first(self) -> tuple | None:
        heads = [x[0] for x in (self.items[:1], [r[0] for r in self.runs[:1]]) if x]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.items or self.runs[0][0] < self.items[0]):
            item, key, run = heappop(self.runs)
            following = next(run, None)
            if following is not None:
                heappush(self.runs, (following, key, run))
            return item
        return heappop(self.items)


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo 2**64."""
    result, left = np.ones(len(exponents), np.uint64), exponents.astype(np.uint64)
    while left.any():
        result *= np.where(left & np.uint64(1), np.uint64(base), np.uint64(1))
        base, left = base * base & _MASK, left >> np.uint64(1)
    return result


SCANNED = "conv long, slice int, depth long, a long, b long, last_a long, last_b long, length long, last_length long"


def _running(turns: DataFrame) -> DataFrame:
    """For each turn, in order: its place in the conversation, the hashes and the length up to it, and its
    own part in these. A conversation that goes on in the next slice starts anew there."""

    def apply(batches):
        conv, state = None, np.zeros(4, np.uint64)  # turns, both hashes and length so far
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column("conv").to_numpy()
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            goes_on = ids[0] == conv
            sizes = np.diff(np.append(starts, len(ids)))
            place = np.arange(len(ids)) - np.repeat(starts, sizes) + 1
            if goes_on:
                place[: sizes[0]] += int(state[0])
            parts = [batch.column(c).to_numpy().view(np.uint64) * _power(base, place) for c, base in zip(("ha", "hb"), _BASES)]
            parts.append(batch.column("size").to_numpy().view(np.uint64))
            sums = []
            for part, before in zip(parts, state[1:]):
                total = np.cumsum(part, dtype=np.uint64)
                total -= np.repeat(total[starts] - part[starts], sizes)
                if goes_on:
                    total[: sizes[0]] += before
                sums.append(total)
            conv, state = ids[-1], np.array([place[-1], *(s[-1] for s in sums)], np.uint64)
            long = lambda x: pa.array(x.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), batch.column("slice"), pa.array(place), *map(long, sums[:2]), *map(long, parts[:2]), long(sums[2]), long(parts[2])],
                [f.split()[0] for f in SCANNED.split(", ")],
            )

    return turns.mapInArrow(apply, SCANNED)


PREFIXES = "conv long, depth long, a long, b long, up_a long, up_b long, length long, before long"


def _joined_slices(scanned: DataFrame) -> DataFrame:
    """Continue conversations that began in an earlier slice, and name the prefix before each turn.

    Needs one row per slice on the driver.
    """
    state = F.struct("conv", "depth", "a", "b", "length")
    ends = scanned.groupBy("slice").agg(F.min("conv").alias("first"), F.max(state).alias("last")).orderBy("slice").collect()
    carried, conv, so_far = {}, None, (0, 0, 0, 0)
    for row in ends:
        last = tuple(row["last"])
        if row["first"] == conv:
            carried[row["slice"]] = conv, so_far
        if last[0] == conv:  # the whole slice belongs to it
            turns, *hashes, length = so_far
            added = [h + x * pow(base, turns, 1 << 64) & _MASK for h, x, base in zip(hashes, last[2:4], _BASES)]
            so_far = (turns + last[1], *added, length + last[4])
        else:
            conv, so_far = last[0], (last[1], last[2] & _MASK, last[3] & _MASK, last[4])

    def apply(batches):
        for batch in batches:
            x = {c: batch.column(c).to_numpy().copy() for c in batch.schema.names}
            for slice_ in set(np.unique(x["slice"]).tolist()) & carried.keys():
                conv, (turns, *hashes, length) = carried[slice_]
                rows = (x["slice"] == slice_) & (x["conv"] == conv)
                for name, before, base in zip("ab", hashes, _BASES):
                    scale = np.uint64(pow(base, turns, 1 << 64)).astype(np.int64)
                    x[name][rows] = x[name][rows] * scale + np.uint64(before).astype(np.int64)
                    x[f"last_{name}"][rows] *= scale
                x["depth"][rows] += turns
                x["length"][rows] += length
            up = [x["a"] - x["last_a"], x["b"] - x["last_b"]]
            columns = [x["conv"], x["depth"], x["a"], x["b"], *up, x["length"], x["length"] - x["last_length"]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in PREFIXES.split(", ")])

    return scanned.mapInArrow(apply, PREFIXES)


def _prefixes(turns: DataFrame, order: str, folder: str) -> DataFrame:
    """One row per turn with the key of the sequence that it ends and of the one before it."""
    spark = turns.sparkSession
    tie = ["role", F.left("text", F.lit(40)).alias("start"), "ha"]
    rows = turns.select(
        "conv", F.col(order).alias("turn"), "role", "text", F.xxhash64("role", "text").alias("ha"), F.xxhash64("text", F.lit(1), "role").alias("hb")
    ).select("conv", "turn", *tie, "hb", F.char_length("text").cast("long").alias("size"))
    keys = ["conv", F.asc_nulls_first("turn"), "role", "start", "ha"]
    ordered = rows.repartitionByRange(shuffle_partitions(spark), *keys).withColumn("slice", F.spark_partition_id())
    _running(ordered.sortWithinPartitions(*keys).select("conv", "slice", "ha", "hb", "size")).write.parquet(f"{folder}/scanned")
    return _joined_slices(spark.read.parquet(f"{folder}/scanned"))


PATHS = [*NODE, "owner", "n", "top", "up_a", "up_b", "before", "length", "children", "leaves", "saved"]
PATHS_SCHEMA = ", ".join(f"{c} long" for c in PATHS)


def _settle(rows: DataFrame) -> DataFrame:
    """Sum subtree totals by time-forward processing within each partition.

    Rows name a node by depth and key, deepest first. A row without an owner is a total for that node from
    elsewhere, others are paths ending there. Paths come back with the children, leaves and savings below
    them, and totals for nodes that are not in the partition come back as rows without an owner.
    """

    def scan(batches):
        queue = SpillingQueue()
        for batch in batches:
            for depth, a, b, owner, n, top, up_a, up_b, before, length, *given in zip(*(c.to_pylist() for c in batch.columns)):
                here = (-depth, a, b)
                if owner is None:
                    queue.push((*here, *given))
                    continue
                children = leaves = saved = 0
                while (first := queue.first()) and first[:3] <= here:
                    level, *key, more, below, tokens = queue.pop()
                    if first[:3] < here:
                        yield -level, *key, *[None] * 7, more, below, tokens
                    else:
                        children, leaves, saved = children + more, leaves + below, saved + tokens
                leaves = leaves or 1
                yield depth, a, b, owner, n, top, up_a, up_b, before, length, children, leaves, saved
                if top:
                    queue.push((1 - top, up_a, up_b, 1, leaves, saved + (n - 1) * (length - before)))
        while queue.first():
            level, *key, more, below, tokens = queue.pop()
            yield -level, *key, *[None] * 7, more, below, tokens

    def apply(batches):
        held = []
        for row in scan(batches):
            held.append(row)
            if len(held) == 1 << 16:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    def _batch(held):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held)], PATHS)

    ordered = rows.sortWithinPartitions(F.desc("depth"), "a", "b", F.asc_nulls_first("owner"))
    return ordered.select(*PATHS).mapInArrow(apply, PATHS_SCHEMA)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in ascending order, of the conversations that end at each node.

    Ids are joined in bounded groups first, so that many equal conversations make a few long texts.
    """
    texts = ends.groupBy(*NODE, F.shiftright("conv", 14).alias("part")).agg(F.sort_array(F.collect_list("conv")).alias("ids"))
    texts = texts.select(*NODE, "part", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def apply(batches):
        node, digest = None, None
        for batch in batches:
            out = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key != node:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return ordered.mapInArrow(apply, "depth long, a long, b long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Nodes of the trie of conversations (``key``, ``order``, role, text).

    A conversation's turns are sorted by ``order`` (null first; ties by role, by the text's first 40
    characters, then by a hash of both). A null role or text counts as empty; repeated rows are repeated
    turns. Turns with a null key are left out. ``conversations`` may list further keys, which have no turns.
    Without any conversation there is no node. Other columns are ignored.

    Returns per node conv_id (its smallest member), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (over its subtree, the characters of
    each node's last turn times its conversations but one) and ends_sha256, a digest of the members
    that end there.
    """
    spark = turns.sparkSession
    folder = scratch_root(spark, "conversations")
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv"), order, empty("role"), empty("text"))
    _prefixes(rows, order, folder).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")

    ends = prefixes.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("conv", "end.*")
    if conversations is not None:
        ids = conversations.select(F.col(key).cast("long").alias("conv")).where("conv is not null").distinct()
        silent = ids.join(ends, "conv", "left_anti").select("conv", *(F.lit(0).cast("long").alias(c) for c in NODE))
        ends = ends.unionByName(silent)
    ends = ends.checkpoint()

    root = ends.agg(F.count("*").alias("n"), F.min("conv").alias("owner")).where("n > 0")
    nodes = prefixes.groupBy(*NODE).agg(
        F.count("*").alias("n"), F.min("conv").alias("owner"), *(F.min(c).alias(c) for c in ("up_a", "up_b", "length", "before"))
    )
    nodes.unionByName(root, allowMissingColumns=True).na.fill(0).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    most = isqrt(prefixes.count())
    is_trunk = (F.col("n") > most) | (F.col("depth") == 0)
    below_trunk = prefixes.join(F.broadcast(nodes.where(is_trunk).select(*NODE)), NODE, "left_anti")
    shards = below_trunk.groupBy(F.col("conv").alias("owner")).agg(F.min(F.struct(*NODE)).alias("shard"))

    paths = _paths(nodes)
    trunk = (F.col("n") > most) | (F.col("top") == 0)
    dealt = paths.where(~trunk).join(shards, "owner").repartition("shard")
    sharded = _settle(dealt).checkpoint()
    to_trunk = sharded.where("owner is null").groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("children", "leaves", "saved")))
    summed = _settle(paths.where(trunk).unionByName(to_trunk, allowMissingColumns=True).repartition(1)).checkpoint()
    done = sharded.unionByName(summed).where("owner is not null")

    # A trunk node may have very many children, so they get its owner without a shuffle.
    parent = lambda df: df.select((F.col("depth") + 1).alias("top"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("owner").alias("parent"))
    above, on = F.broadcast(parent(summed)), ["top", "up_a", "up_b"]
    others = done.where("top > 0").join(above, on, "left_anti").join(parent(sharded.where("owner is not null")), on)
    placed = done.join(above, on).unionByName(others).unionByName(done.where("top = 0"), allowMissingColumns=True)

    placed = placed.join(_digests(ends), NODE, "left").select(
        "owner", "n", "top", "parent", F.col("depth").alias("bottom"), F.col("length").alias("full"), "children", "leaves", "saved", "ends_sha256"
    )
    inside = F.col("depth") < F.col("bottom")
    return nodes.join(placed, ["owner", "n"]).select(
        F.col("owner").alias("conv_id"),
        "depth",
        F.when(F.col("depth") == F.col("top"), F.col("parent")).otherwise(F.col("owner")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(inside, F.lit(1).cast("long")).otherwise(F.col("children")).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") + (F.col("n") - 1) * (F.col("full") - F.col("before"))).alias("saved_tokens"),
        F.coalesce(F.when(~inside, F.col("ends_sha256")), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def _paths(nodes: DataFrame) -> DataFrame:
    """Nodes that the same conversations pass, as one row named by the deepest."""
    grouped = nodes.groupBy("owner", "n").agg(
        F.max(F.struct(*NODE, "length")).alias("end"), F.min(F.struct(F.col("depth").alias("top"), "up_a", "up_b", "before")).alias("start")
    )
    nothing = [F.lit(None).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    return grouped.select("end.*", "start.*", "owner", "n", *nothing)
