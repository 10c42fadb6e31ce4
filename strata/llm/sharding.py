"""Stable placement of documents on shards by a lookup table.

Every shard has its own order of preference over the slots of a table whose size is a prime number.
The shards take turns claiming the next free slot they prefer until the table is full. All shards
then own nearly equal parts, and when one is added or removed, few slots change hands. A document's
hash names a slot, so placement is one lookup in a small broadcast table.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position of the owning shard for every slot; ``slots`` must be prime and above the shards."""
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be at least one shard and a slot for each")
    at = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Append ``shard``, the name of the shard that each row's key belongs to.

    Equal keys share a shard, null keys too. An existing column named ``shard`` is replaced.
    """
    owners = ",".join(map(str, fill_slots(shards, slots)))
    table = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("_slot", "_owner"))
    names = F.array(*map(F.lit, shards))
    table = table.select("_slot", F.get(names, F.col("_owner").cast("int")).alias("_shard"))
    kept = [c for c in docs.columns if c != "shard"]
    placed = docs.withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).join(F.broadcast(table), "_slot")
    return placed.select(*kept, F.col("_shard").alias("shard"))
