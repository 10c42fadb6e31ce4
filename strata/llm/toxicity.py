"""Toxicity score from a linear classifier over character n-grams.

Which n-grams a text contains is weighted twice: by the naive Bayes log-count ratio, which says how
much more often toxic texts contain the n-gram than others, and by a logistic regression trained on
the features scaled that way. N-grams run inside words, with one mark for a word's border.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text import LETTER, LOWER, text_slices, with_text_columns

BUCKETS = 1 << 20
SIZES = (3, 4, 5)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # (BUCKETS,), log-count ratio times learned weight; 0 for most n-grams
    bias: float


def _grams(data: np.ndarray):
    """For each size, the bucket of the n-gram at every position and whether it lies in one word."""
    code = np.where(LETTER[data], LOWER[data], 32).astype(np.uint32)
    letter = code != 32
    value, inner = code.copy(), np.ones(len(code), bool)
    for n in range(2, max(SIZES) + 1):
        last = len(code) - n + 1
        if last < 1:
            return
        if n > 2:
            inner = inner[:last] & letter[n - 2 : n - 2 + last]  # only the ends may be a border
        value = value[:last] * np.uint32(0x01000193) + code[n - 1 :]
        if n in SIZES:
            yield n, (value * np.uint32(0x9E3779B1)) >> 12, inner


def _present(data, offsets, wanted):
    """Distinct (document, bucket) pairs of the wanted buckets, sorted."""
    found = []
    for n, bucket, inner in _grams(data):
        at = np.flatnonzero(wanted[bucket] & inner)
        doc = np.searchsorted(offsets, at, "right") - 1
        whole = at + n <= offsets[doc + 1]
        found.append(doc[whole] * BUCKETS + bucket[at[whole]])
    pairs = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs // BUCKETS, pairs % BUCKETS


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    texts_per_class: int = 4_000,
    n_features: int = 8_000,
    epochs: int = 300,
) -> ToxicityModel:
    """Learn from a bounded sample: up to ``texts_per_class`` labelled texts with label 1 and 0 each,
    chosen by a hash of their key.

    The ``n_features`` n-grams whose log-count ratio is most certain are used. Null labels, keys and
    texts are left out. If a class has no text, every score is 0.5 less a little: nothing is toxic.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        some = known.where((F.col("label") == value) & F.col("key").isNotNull())
        some = some.orderBy(F.xxhash64("key"), "key").limit(texts_per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def gather(batches):
        """Sparse rows: the label and the n-grams present, as packed 32-bit numbers."""
        every = np.ones(BUCKETS, bool)
        for batch in batches:
            packed = []
            for data, offsets in text_slices(batch.column("text")):
                doc, bucket = _present(data, offsets, every)
                cuts = np.searchsorted(doc, np.arange(len(offsets)))
                packed += [bucket[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], ["label", "grams"])

    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for value, grams in zip(batch.column("label").to_pylist(), batch.column("grams")):
                total[value, np.frombuffer(grams.as_buffer(), np.int32)] += 1
        some = np.flatnonzero(total.sum(0) > 1)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0, some]), pa.array(total[1, some])], ["bucket", "clean", "toxic"])

    rows = sample.where("text is not null").select("label", "text").mapInArrow(gather, "label int, grams binary").checkpoint()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -0.01)
    counts = rows.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    share = lambda name, n: (F.col(name) + 0.5) / (n + 1.0)
    ratio = F.log(share("toxic", sizes[1]) / share("clean", sizes[0]))
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = counts.select("bucket", ratio.alias("ratio"), F.abs(ratio / doubt).alias("sure")).orderBy(F.desc("sure"), "bucket").limit(n_features).toPandas()
    slot = np.full(BUCKETS, -1, np.int32)
    slot[best.bucket.to_numpy()] = np.arange(len(best))

    def pick(batches):
        for batch in batches:
            used = []
            for grams in batch.column("grams"):
                at = slot[np.frombuffer(grams.as_buffer(), np.int32)]
                used.append(at[at >= 0].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(used, pa.binary())], ["label", "grams"])

    sparse = rows.mapInArrow(pick, "label int, grams binary").toPandas()
    target = sparse.label.to_numpy(float)
    present = [np.frombuffer(g, np.int32) for g in sparse.grams]
    length = np.array([len(g) for g in present])
    row, column = np.repeat(np.arange(len(present), dtype=np.int32), length), np.concatenate(present)
    del sparse, present
    scale = best.ratio.to_numpy()
    value = scale[column].astype(np.float32)
    weight, bias = np.zeros(len(scale)), 0.0
    power, bias_power = np.full(len(scale), 1e-8), 1e-8
    for _ in range(epochs):
        guess = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, value * weight[column], len(target)), -30, 30)))
        wrong = (target - guess) / len(target)
        slope = np.bincount(column, value * wrong[row], len(scale)) - 1e-4 * weight
        power, bias_power = power + slope**2, bias_power + wrong.sum() ** 2
        weight += 0.05 * slope / np.sqrt(power)
        bias += 0.1 * wrong.sum() / np.sqrt(bias_power)
    weights = np.zeros(BUCKETS, np.float32)
    weights[best.bucket.to_numpy()] = weight * scale
    return ToxicityModel(weights, float(bias))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5 on).

    A null or empty text has no n-gram and gets the score of the model's bias alone. Existing
    columns with these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(data, offsets):
        model = shared.value
        doc, bucket = _present(data, offsets, model.weights != 0)
        total = model.bias + np.bincount(doc, model.weights[bucket], len(offsets) - 1)
        chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return [chance, (chance >= 0.5).astype(np.int32)]

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return with_text_columns(docs, text, fields, compute)
