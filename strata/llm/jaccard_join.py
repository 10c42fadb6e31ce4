"""Similarity join of documents on the Jaccard index of their word shingles.

The join solves the T-occurrence problem: two documents link if at least T of the inverted lists of
one document's shingles name the other. As in DivideSkip, the lists are divided. A document's T - 1
longest lists are left aside, so that every partner must occur in one of the remaining short lists;
those are merged by a sorted shuffle. The long lists are never merged: whether a candidate is in
them is probed by binary search in its sorted shingles, when the pair is checked.

A list of few documents names all its pairs at once. Groups of near copies make lists long, which would
name every pair of the group. So long lists first link their members to a few leaders only. Documents
that stand in many long lists lead, as they are close to what the group has in common, and near copies
find the same leaders in all their lists. What that joins is one group, and the last pass over the long
lists pairs documents of different groups alone. There, a list is cut into blocks, and each pair of
blocks is a piece of work of its own.

A list says at which position of a document's lists it stands. For the first list that two documents
share, no more common shingles can follow than either has left, so most pairs are ruled out by position.
Nothing is capped or dropped on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.graph import connected_components
from strata.llm.text import LOWER, mix, runs, span_hashes, text_slices
from strata.session import scratch_root

WORD = np.ones(256, bool)
WORD[[32, *range(9, 14)]] = False
SKETCH_BITS = 256
#: Two sets with an index of 0.8 differ in 26 bits on average; beyond 80 with a chance under 1e-18.
SKETCH_DIFFER = 80
MEMBER_SLOTS = 1 << 22
PAIRS_AT_ONCE = 250_000
TEXTS_AT_ONCE = 2_000
BLOCK = 1_024
#: Lists of more documents than this are long.
FEW = 8
#: Near copies of one text need not be similar enough to each other, so a list has several leaders.
LEADERS = 3


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles as 64-bit hashes; a shorter text is one shingle."""
    for data, offsets in text_slices(texts):
        starts, ends = runs(WORD[data], offsets)
        hashed = span_hashes(LOWER[data], starts, ends)
        cuts = np.searchsorted(starts, offsets)
        grams = np.zeros(max(len(hashed) - words + 1, 0), np.uint64)
        for k in range(words if len(grams) else 0):
            grams = grams * np.uint64(0xD6E8FEB86659FD93) + hashed[k : k + len(grams)]
        grams = mix(grams)
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last - first >= words:
                found = np.sort(grams[first : last - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif last > first:
                part = hashed[first:last] * np.arange(3, 3 + 2 * (last - first), 2, dtype=np.uint64)
                yield mix(part.sum(keepdims=True) + np.uint64(last - first))
            else:
                yield np.zeros(0, np.uint64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of the smallest shingle in each of 256 ranges, packed into four integers."""
    edges = np.arange(SKETCH_BITS, dtype=np.uint64) << np.uint64(56)
    at = np.searchsorted(shingles, edges)
    low = np.append(shingles, np.uint64(0))[at]
    filled = (low >> np.uint64(56)) == np.arange(SKETCH_BITS, dtype=np.uint64)
    filled &= at < len(shingles)
    return np.packbits(filled & ((low & np.uint64(1)) == 1)).view(np.int64)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size, a 128-bit key of the set and its sketch; besides, per group of
    texts read together, the shingles that several of them have (kind 1: shingle, texts)."""

    def apply(batches):
        for batch in batches:
            ids, sizes, rows, every = batch.column("doc_id"), [], [], []
            for found in shingle_sets(batch.column("text"), words):
                sizes.append(len(found))
                rows.append([found.sum().view(np.int64), (found * (found | np.uint64(1))).sum().view(np.int64), *_sketch(found)])
                every.append(found)
            grams = np.sort(np.concatenate(every)) if every else np.zeros(0, np.uint64)
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
            times = np.diff(np.append(first, len(grams)))
            often = times >= 2
            n, m = len(ids), int(often.sum())
            table = np.array(rows, np.int64).reshape(n, 6)
            none = pa.nulls(m, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([ids.cast(pa.int64()), pa.array(grams[first[often]].view(np.int64))]),
                    pa.array(np.append(sizes, times[often]).astype(np.int64)),
                    pa.array(np.repeat([False, True], [n, m])),
                    *(pa.concat_arrays([pa.array(table[:, c]), none]) for c in range(6)),
                ],
                ["id", "n", "frequent", "key_a", "key_b", "s0", "s1", "s2", "s3"],
            )

    return docs.mapInArrow(
        apply, "id long, n long, frequent boolean, key_a long, key_b long, s0 long, s1 long, s2 long, s3 long"
    )


def _short_lists(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(gram, doc_id, n, pos) for each document's shortest lists, as many as a partner can't avoid.

    Lists of frequent shingles count as longest, others are ordered by hash. Repeated sets within a
    task appear once, as copies are linked by their key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def apply(batches):
        seen, frequent = set(), shared.value
        for batch in (b.slice(first, TEXTS_AT_ONCE) for b in batches for first in range(0, len(b), TEXTS_AT_ONCE)):
            grams, owner, size = [], [], []
            for i, found in enumerate(shingle_sets(batch.column("text"), words)):
                n = len(found)
                key = (n, int(found.sum()), int((found * (found | np.uint64(1))).sum()))
                if n == 0 or key in seen:
                    continue
                seen.add(key)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                    common = frequent[at] == found
                    found = np.concatenate([found[~common], found[common]])
                short = n - (n * percent + 99) // 100 + 1
                grams.append(found[:short]), owner.append(i), size.append(n)
            lengths = [len(g) for g in grams]
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(grams).view(np.int64)),
                        batch.column("doc_id").cast(pa.int64()).take(pa.array(np.repeat(owner, lengths))),
                        pa.array(np.repeat(size, lengths)),
                        pa.array(np.concatenate([np.arange(k) for k in lengths])),
                    ],
                    ["gram", "doc_id", "n", "pos"],
                )

    return docs.mapInArrow(apply, "gram long, doc_id long, n long, pos long")


def _mixed_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that name documents of several groups, with each document's group, its number of lists,
    the list before this one among them, and the number of blocks of about ``BLOCK`` documents in the list."""
    grouped = lists.join(groups, lists.doc_id == groups.node, "left").select(
        "gram", "doc_id", "n", "pos", F.coalesce("component", "doc_id").alias("group")
    )
    own = Window.partitionBy("doc_id", "n")
    grouped = grouped.withColumn("n_lists", F.count("*").over(own)).withColumn("previous", F.lag("gram").over(own.orderBy("pos", "gram")))
    whole = Window.partitionBy("gram")
    spread = grouped.withColumn("low", F.min("group").over(whole)).withColumn("high", F.max("group").over(whole))
    spread = spread.withColumn("blocks", F.ceil(F.count("*").over(whole) / BLOCK).cast("int"))
    return spread.where("low <> high").drop("low", "high")


def _may_link(n, pos, other_n, other_pos, percent: int, least=np.minimum):
    """Whether two sets can overlap enough if the shingle at these positions is their first common one.

    Pairs that share an earlier list are found there, so the answer may be wrong for them here.
    """
    return least(n - pos, other_n - other_pos) * (100 + percent) >= (n + other_n) * percent


def _by_work(batches, columns: list[str], pairs: Callable[..., Iterator[pa.RecordBatch]], together: int | None = None) -> Iterator[pa.RecordBatch]:
    """Call ``pairs`` with arrays of the columns. Rows with the same first column come together; if
    ``together`` is given, only where they are no more than that."""
    held = None
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in columns]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        work = rows[0]
        cut = int(np.flatnonzero(np.append(True, work[1:] != work[:-1]))[-1]) if len(work) else 0  # the last may go on
        cut = cut if together is None else max(cut, len(work) - together)
        yield from pairs(*(x[:cut] for x in rows))
        held = [x[cut:] for x in rows]
    if held is not None:
        yield from pairs(*held)


def _different_groups(work: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of different groups within a piece of work, sorted by both."""
    if not len(work):
        return
    new = work[1:] != work[:-1]
    ends = np.flatnonzero(np.append(new, True)) + 1
    borders = np.flatnonzero(np.append(new | (group[1:] != group[:-1]), True)) + 1
    rows = np.arange(len(work))
    other = borders[np.searchsorted(borders, rows, "right")]
    count = ends[np.searchsorted(ends, rows, "right")] - other
    so_far, first = np.cumsum(count), 0
    while first < len(work):  # at most PAIRS_AT_ONCE pairs, or those of one document
        done = so_far[first - 1] if first else 0
        part = slice(first, max(first + 1, int(np.searchsorted(so_far, done + PAIRS_AT_ONCE, "right"))))
        first = part.stop
        left = np.repeat(rows[part], count[part])
        yield left, other[left] + np.arange(len(left)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs without repeats, the smaller id first."""
    a, b = np.minimum(a, b), np.maximum(a, b)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)]
    return a[new], b[new]


def _pairs_of_few(lists: DataFrame, percent: int) -> DataFrame:
    """Replace each list of few documents by its pairs (a, b) that sizes and positions permit; rows of long
    lists stay as they are. The rows of a list must follow one another."""

    def pairs(gram, doc, n, pos, size):
        rows = [pa.array(x[size > FEW]) for x in (gram, doc, n, pos)]
        none = pa.nulls(len(rows[0]), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, *rows], names)
        order = np.lexsort((doc, gram))
        order = order[size[order] <= FEW]
        gram, doc, n, pos = gram[order], doc[order], n[order], pos[order]
        for left, right in _different_groups(gram, doc):
            fit = _may_link(n[left], pos[left], n[right], pos[right], percent)
            a, b = _distinct(doc[left[fit]], doc[right[fit]])
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none, none, none, none], names)

    names = ["a", "b", "gram", "doc_id", "n", "pos"]
    return lists.mapInArrow(
        lambda batches: _by_work(batches, [*names[2:], "size"], pairs, FEW), "a long, b long, gram long, doc_id long, n long, pos long"
    )


def _pairs_with_leaders(lists: DataFrame, percent: int) -> DataFrame:
    """Each document with the leaders of its lists: of the members of about its size, the first in orders
    that are the same in all lists. Documents in many lists for their size come first."""
    size_class = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    others = F.floor(-50 * F.col("n_lists") / F.col("n"))
    member = lambda k: F.struct(others.alias("others"), F.xxhash64("doc_id", F.lit(k)).alias("order"), "doc_id", "group", "n", "pos")
    in_class = Window.partitionBy("gram", size_class)
    led = lists.withColumn("leaders", F.array(*(F.min(member(k)).over(in_class) for k in range(LEADERS))))
    led = led.withColumn("leader", F.explode("leaders"))
    fits = _may_link(F.col("n"), F.col("pos"), F.col("leader.n"), F.col("leader.pos"), percent, F.least)
    pairs = led.where((F.col("group") != F.col("leader.group")) & fits)
    return pairs.select(F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b")).distinct()


def _pairs_across_groups(lists: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of documents of different groups that share a list, sizes and positions permitting.

    Each document of a long list goes to every pair of blocks that its own block is in. Two documents
    that also share the list before this one are paired there.
    """

    def pairs(work, doc, n, pos, group, block, alone, previous):
        for left, right in _different_groups(work, group):
            fit = _may_link(n[left], pos[left], n[right], pos[right], percent) & (alone[left] | (block[left] != block[right]))
            fit &= (previous[left] != previous[right]) | (previous[left] == 0)
            a, b = _distinct(doc[left[fit]], doc[right[fit]])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    columns = ["work", "doc_id", "n", "pos", "group", "block", "alone", "previous"]
    lists = lists.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    lists = lists.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = F.when(F.col("blocks") == 1, F.col("gram")).otherwise(F.xxhash64("gram", F.least("block", "with"), F.greatest("block", "with")))
    lists = lists.withColumn("work", work).withColumn("alone", F.col("block") == F.col("with")).withColumn("previous", F.coalesce("previous", F.lit(0)))
    rows = lists.select(columns).repartition("work").sortWithinPartitions("work", "group")
    return rows.mapInArrow(lambda batches: _by_work(batches, columns, pairs), "a long, b long").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets really overlap enough, but for pairs of equal sets; sketches spare
    most others the exact check."""
    sketch = [f"s{k}" for k in range(4)]
    side = lambda x: profiles.select(
        F.col("id").alias(x), F.struct("n", "key_a", "key_b").alias(f"{x}_set"), *(F.col(s).alias(f"{x}_{s}") for s in sketch)
    ).dropDuplicates([x])
    differ: Column = sum((F.bit_count(F.col(f"a_{s}").bitwiseXOR(F.col(f"b_{s}"))) for s in sketch), F.lit(0))
    likely = pairs.join(side("a"), "a").join(side("b"), "b")
    likely = likely.where((differ <= SKETCH_DIFFER) & (F.col("a_set") != F.col("b_set"))).select("a", "b").checkpoint()

    # Only documents of likely pairs need their sets. A table of fixed size says which may be among them.
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(MEMBER_SLOTS)).cast("int")
    members = likely.select(F.explode(F.array("a", "b")).alias("id")).select(slot("id").alias("slot")).distinct()
    wanted = np.zeros(MEMBER_SLOTS, bool)
    wanted[members.toArrow().column("slot").to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def sets(batches):
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column("slot").to_numpy()]))
            packed = [found.tobytes() for found in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(packed, pa.binary())], ["id", "found"])

    found = docs.select("doc_id", "text", slot(F.col("doc_id").cast("long")).alias("slot")).mapInArrow(sets, "id long, found binary")

    def probe(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                if len(a) > len(b):
                    a, b = b, a
                at = np.searchsorted(b, a)
                both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = likely.join(found.select(F.col("id").alias("a"), F.col("found").alias("set_a")), "a").join(
        found.select(F.col("id").alias("b"), F.col("found").alias("set_b")), "b"
    )
    return with_sets.select("a", "b", "set_a", "set_b").mapInArrow(probe, "a long, b long")


def link_similar(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, frequent_share: float = 5e-5
) -> DataFrame:
    """Group documents that are linked by similar sets of ``words``-word shingles.

    Returns one row per input row: doc_id, n_shingles (size of its set) and component_id (smallest
    doc_id reachable by links). Two documents link when their Jaccard index is at least ``percent``
    hundredths. A null or empty text has no shingle and no link; rows with equal keys count as one
    document; a null key gives a null component. Other columns are ignored.

    ``frequent_share`` only orders the lists: shingles in more than about that share of all texts count as
    long lists. They are counted where several texts read together have them. There are at most (mean set
    size / share) of them, and far fewer in real text, so they can be broadcast.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    everything = _profiles(docs, words).checkpoint()
    profiles = everything.where("not frequent").drop("frequent")
    total = profiles.count()
    often = everything.where("frequent").groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") > max(10, total * frequent_share))
    frequent = np.sort(often.select("id").toArrow().column("id").to_numpy().view(np.uint64))

    filled = profiles.where("n > 0 and id is not null")
    first = filled.groupBy("n", "key_a", "key_b").agg(F.min("id").alias("b"), F.count("*").alias("copies")).where("copies > 1")
    copies = filled.join(first, ["n", "key_a", "key_b"]).select(F.col("id").alias("a"), "b")

    folder = scratch_root(docs.sparkSession, "lists")  # as Parquet, several times smaller than a checkpoint
    sized = _short_lists(docs.where("doc_id is not null"), words, percent, frequent).withColumn(
        "size", F.count("*").over(Window.partitionBy("gram"))
    )
    _pairs_of_few(sized.where("size > 1"), percent).write.parquet(f"{folder}/all")
    found = docs.sparkSession.read.parquet(f"{folder}/all")
    few = found.where("a is not null").select("a", "b").distinct()
    lists = found.where("a is null").drop("a", "b")
    groups = connected_components(copies.unionByName(_verified(few, docs, profiles, words, percent)))
    # Groups only grow, so a list within one group is done with.
    _mixed_lists(lists, groups).write.parquet(f"{folder}/mixed")
    mixed = docs.sparkSession.read.parquet(f"{folder}/mixed")
    stars = lambda: groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    led = _verified(_pairs_with_leaders(mixed, percent), docs, profiles, words, percent)
    groups = connected_components(stars().unionByName(led))
    across = _pairs_across_groups(_mixed_lists(mixed.select("gram", "doc_id", "n", "pos"), groups), percent)
    more = _verified(across, docs, profiles, words, percent)
    components = connected_components(stars().unionByName(more))
    lists_path = docs.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    lists_path.getFileSystem(docs.sparkSession._jsc.hadoopConfiguration()).delete(lists_path, True)
    return profiles.join(components, profiles.id == components.node, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
