"""Text quality by the perplexity of a language model trained on trusted text.

The model gives each word after the one before it, by interpolated modified Kneser-Ney smoothing.
All its counts are made by word pair across the cluster and grow with the trusted text.

Scoring is one join. The logarithm of a text's probability is written as a sum over its words and
word pairs, each with a value of its own: a pair's value says how much more likely the model finds
its second word than it would by backing off. What the model doesn't know adds nothing. So texts
send their words and pairs to the shards that hold the values, and the values are summed by text.
Very frequent entries would be hot keys there; a fixed number of them is broadcast instead, next to
a bit table of fixed size that keeps back most pairs that no shard knows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text import LETTER, runs, span_hashes, text_slices
from strata.session import scratch_root

COMMON_ENTRIES = 1 << 19
FILTER_BITS, BITMAP_BITS = 1 << 27, 1 << 15
#: One trusted text in three sets the limits and doesn't train the model, as known texts score too well.
LIMIT_FOLDS = 3

_WORD = LETTER.copy()
_WORD[48:58] = True
_SIGN = ~_WORD
_SIGN[[32, *range(9, 14)]] = False
_BEGIN, _END = np.uint64(1), np.uint64(2)


def _entries(data: np.ndarray, offsets: np.ndarray):
    """Words (runs of letters and digits, or of signs) with marks for a text's begin and end: their
    hashes, the text of each, and for all but the last of a text the hash of the pair it begins."""
    spans = [runs(kind[data], offsets) for kind in (_WORD, _SIGN)]
    starts, ends = (np.concatenate(x) for x in zip(*spans))
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    texts = np.arange(len(offsets) - 1)
    cuts = np.searchsorted(starts, offsets)
    doc = np.repeat(texts, np.diff(cuts) + 2)
    words = np.empty(len(doc), np.uint64)
    begin, end = cuts[:-1] + 2 * texts, cuts[1:] + 2 * texts + 1
    inner = np.ones(len(doc), bool)
    inner[begin] = inner[end] = False
    words[inner] = span_hashes(data, starts, ends)
    words[begin], words[end] = _BEGIN, _END
    first = np.flatnonzero(words != _END)
    second = words[first + 1]
    pairs = words[first] ^ (second << np.uint64(23) | second >> np.uint64(41))
    return words.view(np.int64), doc, first, pairs.view(np.int64)


def count_pairs(texts: DataFrame, text: str = "text") -> DataFrame:
    """(first, second, n): how often each pair of adjacent words occurs in all texts, as hashes."""

    def apply(batches):
        for batch in batches:
            for data, offsets in text_slices(batch.column("text")):
                words, _, first, pairs = _entries(data, offsets)
                _, at, n = np.unique(pairs, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (words[first[at]], words[first[at] + 1], n)], ["first", "second", "n"]
                )

    counted = texts.select(F.col(text).alias("text")).mapInArrow(apply, "first long, second long, n long")
    return counted.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame, column: str) -> Column:
    """What to take off counts of one, two and more, estimated from the counts of counts."""
    found = counts.agg(*(F.count_if(F.col(column) == k) for k in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (max(n, 1) for n in found)
    y = n1 / (n1 + 2 * n2)
    one, two, more = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [1, 2, 3]).tolist()
    return F.when(F.col(column) == 1, one).when(F.col(column) == 2, two).otherwise(more)


def kneser_ney(pairs: DataFrame) -> tuple[DataFrame, float]:
    """The values (key, n, value) of all words and pairs, and the chance of an unknown word.

    A word's own chance depends on how many different words it follows, not on how often it occurs.
    """
    key = F.col("first").bitwiseXOR(F.shiftleft("second", 23).bitwiseOR(F.shiftrightunsigned("second", 41))).alias("key")
    words = pairs.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("k"))
    less = _discount(words, "k")
    kinds, size, spare = words.agg(F.count("*"), F.sum("k"), F.sum(less)).first()
    if not kinds:
        return pairs.select(key, "n", F.lit(0.0).alias("value")), 1.0
    unknown = spare / size / (kinds + 1)
    words = words.select("word", ((F.col("k") - less) / size + unknown).alias("chance"))

    less = _discount(pairs, "n")
    contexts = pairs.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("total"), (F.sum(less) / F.sum("n")).alias("spare"))
    full = pairs.join(contexts.withColumnRenamed("word", "first"), "first").join(words.withColumnRenamed("word", "second"), "second")
    backed_off = F.col("spare") * F.col("chance")
    of_pairs = full.select(key, "n", F.log(((F.col("n") - less) / F.col("total") + backed_off) / backed_off).alias("value"))
    own = F.coalesce(F.log(F.col("chance") / unknown), F.lit(0.0)) + F.coalesce(F.log("spare"), F.lit(0.0))
    of_words = words.join(contexts, "word", "full").select(F.col("word").alias("key"), F.coalesce("total", F.lit(1)).alias("n"), own.alias("value"))
    return of_pairs.unionByName(of_words), unknown


def _split_common(model: DataFrame) -> tuple[pa.Table, DataFrame]:
    """The most frequent entries, at most COMMON_ENTRIES, and all others."""
    level = F.floor(F.log2("n") * 4)
    least, total = None, 0
    for row in model.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # at most 256 levels
        total += row["count"]
        if total > COMMON_ENTRIES:
            break
        least = row["level"]
    common = F.lit(False) if least is None else level >= least
    return model.where(common).select("key", "value").toArrow(), model.where(~common).select("key", "value")


def perplexities(docs: DataFrame, model: DataFrame, unknown: float, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``perplexity``; a null text or one without words has none (null)."""
    common, rare = _split_common(model)
    order = np.argsort(common.column("key").to_numpy())
    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    maps = rare.groupBy(F.floor(slot / BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(slot % BITMAP_BITS).alias("bits"))
    bits = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for part, found in zip(*(c.to_pylist() for c in maps.toArrow().columns)):
        bits[part] = np.frombuffer(found, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(
        (common.column("key").to_numpy()[order], common.column("value").to_numpy()[order], bits.ravel())
    )
    kept = [f for f in docs.schema.fields if f.name != text]
    fields = T.StructType([*kept, *T.StructType.fromDDL("n_words long, known double, rest array<long>")])

    def apply(batches):
        keys, values, bits = shared.value
        for batch in batches:
            first = 0
            for data, offsets in text_slices(batch.column(text)):
                words, doc, begins, pairs = _entries(data, offsets)
                n = len(offsets) - 1
                entry, owner = np.concatenate([words, pairs]), np.concatenate([doc, doc[begins]])
                at = np.minimum(np.searchsorted(keys, entry), max(len(keys) - 1, 0))
                known = keys[at] == entry if len(keys) else np.zeros(len(entry), bool)
                total = np.bincount(owner[known], values[at[known]], n) if known.any() else np.zeros(n)
                place = entry & (FILTER_BITS - 1)
                ask = np.flatnonzero(~known & ((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
                ask = ask[np.argsort(owner[ask], kind="stable")]
                cuts = np.searchsorted(owner[ask], np.arange(n + 1)).astype(np.int32)
                rest = pa.ListArray.from_arrays(pa.array(cuts), pa.array(entry[ask]))
                part = batch.slice(first, n)
                columns = [*(part.column(f.name) for f in kept), pa.array(np.bincount(doc, minlength=n) - 2), pa.array(total), rest]
                yield pa.RecordBatch.from_arrays(columns, fields.names)
                first += n

    asked = docs.mapInArrow(apply, fields).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = asked.select("row", F.explode("rest").alias("key")).join(rare, "key").groupBy("row").agg(F.sum("value").alias("more"))
    chance = F.col("known") + F.coalesce("more", F.lit(0.0)) + (F.col("n_words") + 1) * float(np.log(unknown))
    perplexity = F.when(F.col("n_words") > 0, F.exp(-chance / (F.col("n_words") + 1)))
    return asked.join(found, "row", "left").select(*(f.name for f in kept), perplexity.alias("perplexity"))


def judge_quality(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", quantile: float = 0.998
) -> DataFrame:
    """One row per document: key, language, perplexity, the language's threshold, and ``keep``.

    ``trusted`` holds the keys of trusted documents. Two thirds of them, by a hash of the key, train
    the model. A language's threshold is the given quantile of the others' perplexity, or that of all
    languages together where it has none. Null languages form a group of their own. Texts without
    words, and all texts if no trusted text is left for thresholds, are kept.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(language), F.lit("")).alias("language"), F.col(text).alias("text"))
    trusted = trusted.select(F.col(key).alias("key")).where("key is not null").distinct()
    for_limit = F.pmod(F.xxhash64("key"), F.lit(LIMIT_FOLDS)) == 0
    spark, folder = docs.sparkSession, scratch_root(docs.sparkSession, "words")  # Parquet is smaller than a checkpoint
    count_pairs(rows.select("key", "text").join(trusted.where(~for_limit), "key", "left_semi")).write.parquet(f"{folder}/pairs")
    model, unknown = kneser_ney(spark.read.parquet(f"{folder}/pairs"))
    model.write.parquet(f"{folder}/model")
    scored = perplexities(rows, spark.read.parquet(f"{folder}/model"), unknown).checkpoint()
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    known = scored.join(trusted.where(for_limit), "key", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    overall = known.agg(limit).first()["threshold"]
    judged = scored.join(known.groupBy("language").agg(limit), "language", "left")
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    keep = F.coalesce(F.col("perplexity") <= threshold, F.lit(True))
    return judged.select(
        F.col("key").alias(key), F.nullif("language", F.lit("")).alias(language), "perplexity", threshold.alias("threshold"), keep.alias("keep")
    )
