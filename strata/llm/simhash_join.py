"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

A fingerprint has 64 bits, each set if more than half of the text's word shingles have it set in their
hash. Two documents link if their fingerprints differ in at most four bits.

Fingerprints are cut into three segments. Of four differing bits, either one segment has none, or two
segments have at most one each. The first case is met by the segment itself. For the second, segments are
decoded to codewords of the binary Golay code, in which every 23-bit word is within three bits of exactly
one codeword. Words that differ in one bit have the same nearest codeword, or each is four bits from the
other's. So a segment gets the index of its nearest codeword and those of lower ones four bits away, and
two such segments always share an index. Each pair of segments gives keys of 24 bits.

Fingerprints that share a key are compared, but not pair by pair: a search spreads from one to all
within reach and never visits one twice, which gives the links that hold a group together and no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import connected_components

SHINGLES_AT_ONCE = 1 << 16
DIFFER = 4
#: First bit and length of each segment.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
#: Fingerprints compared in one task; keys that more of them share are split.
GROUP = 1 << 15
SMALL = 8
SAMPLE = 16

GENERATOR = 0b110001110101  # of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainders() -> np.ndarray:
    """Remainder of every 12-bit value followed by eleven zeros, divided by the generator."""
    rest = np.arange(1 << 12) << 11
    for bit in reversed(range(11, 23)):
        rest = np.where(rest >> bit & 1, rest ^ GENERATOR << (bit - 11), rest)
    return rest


REMAINDERS = _remainders()


def _errors() -> np.ndarray:
    """For each remainder, the bits to flip to reach its nearest codeword, then those for the codewords
    four bits away (at most five; the nearest is repeated where there are fewer)."""
    found = [[] for _ in range(1 << 11)]
    for weight in range(DIFFER + 1):
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for rest, flip in zip(REMAINDERS[flips >> 11] ^ flips & 2047, flips):
            found[rest].append(flip)
    return np.array([(f + f[:1] * 6)[:6] for f in found])


ERRORS = _errors()


def codeword_indexes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Six codeword indexes for each 23-bit word and which of them are its keys.

    Words that differ in at most one bit have a key in common.
    """
    rest = REMAINDERS[words >> 11] ^ words & 2047
    indexes = (words[:, None] ^ ERRORS[rest]) >> 11
    wanted = indexes < indexes[:, :1]
    wanted[:, 0] = True
    return indexes, wanted


def fingerprint(text: bytes, words: int = 4) -> int:
    """SimHash of a text's shingles, repeats included; a shorter text is one shingle, none gives 0."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(words, len(found))
    starts, ends = starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for first in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(first, first + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, key: str, text: str, words: int = 4) -> DataFrame:
    """(id, fingerprint) of every row; a null text counts as empty."""

    def apply(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(apply, "id long, print long")


def _with_keys(prints: DataFrame) -> DataFrame:
    """(key, print) for every key of each fingerprint."""

    def keys(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        segments = [(values >> np.uint64(at)).astype(np.int64) & ((1 << length) - 1) for at, length in SEGMENTS]
        every = np.arange(len(values))
        for kind, segment in enumerate(segments):
            yield every, segment | kind << 32
        decoded = [codeword_indexes(segment) for segment in segments]
        for kind, ((left, use_left), (right, use_right)) in enumerate(combinations(decoded, 2), len(SEGMENTS)):
            row, i, j = np.nonzero(use_left[:, :, None] & use_right[:, None, :])
            yield row, left[row, i] << 12 | right[row, j] | kind << 32

    def apply(batches):
        for batch in batches:
            values = batch.column("print").to_numpy(zero_copy_only=False)
            for row, key in keys(values.view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], ["key", "print"])

    return prints.mapInArrow(apply, "key long, print long")


def holding_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between distinct fingerprints that join all that can reach each other, one less than they are."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= DIFFER
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), at), found
                reached.extend(found)


def _links(keyed: DataFrame) -> DataFrame:
    """(a, b): links that connect the fingerprints sharing a group, for groups (key, one, other)."""

    def apply(batches):
        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            held = np.concatenate([held, rows])
            borders = np.flatnonzero((held[1:, :3] != held[:-1, :3]).any(axis=1)) + 1
            if len(borders):  # the last group may go on
                yield from joined(held[: borders[-1]], borders[:-1])
                held = held[borders[-1] :]
        yield from joined(held, np.zeros(0, np.int64))

    def joined(rows, borders):
        edges = np.concatenate([[0], borders, [len(rows)]])
        sizes, prints = np.diff(edges), rows[:, 3].copy().view(np.uint64)
        found, group = [], np.repeat(np.where(sizes <= SMALL, np.arange(len(sizes)), -1), sizes)
        for step in range(1, min(SMALL, len(rows))):  # small groups all at once, each with its next neighbours
            a, b = prints[:-step], prints[step:]
            near = (group[:-step] == group[step:]) & (group[step:] >= 0) & (np.bitwise_count(a ^ b) <= DIFFER)
            found.append((a[near], b[near]))
        for g in np.flatnonzero(sizes > SMALL):
            found.extend(holding_links(prints[edges[g] : edges[g + 1]]))
        if found:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    groups = ["key", "one", "other"]
    rows = keyed.repartition(*groups).sortWithinPartitions(*groups, "print").select(*groups, "print")
    return rows.mapInArrow(apply, "a long, b long").distinct()


def _split_large(keyed: DataFrame, prints: DataFrame) -> DataFrame:
    """Deal keys shared by more than ``GROUP`` fingerprints out to groups in which every two still meet.

    A sample says which keys these are; a wrong guess changes a group's size, not what is found. At most
    (keys of all fingerprints / GROUP) are named, two of a million rows or so.
    """
    sampled = _with_keys(prints.where(F.pmod(F.xxhash64("print"), F.lit(SAMPLE)) == 0))
    large = sampled.groupBy("key").count().where(F.col("count") > GROUP // SAMPLE)
    large = large.select("key", F.ceil(F.col("count") * SAMPLE * 2 / GROUP).cast("long").alias("blocks"))
    marked = keyed.join(F.broadcast(large), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("print", F.lit(1)), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: F.struct(F.least(i, own).alias("one"), F.greatest(i, own).alias("other")))
    return marked.select("key", "print", F.explode(pairs).alias("pair")).select("key", "pair.*", "print")


def link_by_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """Group documents that are linked by fingerprints differing in at most four bits.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id reachable by links. Null, empty and blank texts have fingerprint zero and link like
    any other. Rows that share an id get the component of their own text each. A row without an id gets the
    component that its text belongs to, or null if no row with an id does. Other columns are ignored.
    """
    found = with_fingerprint(docs, key, text, words).checkpoint()
    by_print = found.groupBy("print").agg(F.min("id").alias("first"))
    prints = by_print.select("print")
    near = connected_components(_links(_split_large(_with_keys(prints), prints)))
    groups = by_print.join(near, by_print["print"] == near.node, "left").select(
        "print", "first", F.coalesce("component", "print").alias("group")
    )
    least = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(least, "group").select("print", "component_id")
    return found.join(named, "print").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
