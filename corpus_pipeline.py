"""Corpus preparation from raw documents to token ids.

Each stage takes the session, the documents the stage before kept, and the folder of source tables.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_pairs, jaccard_join, language_id, source_mixing, toxicity
from strata.llm.jobs import MIXTURE, tokenizer_file
from strata.session import checkpoint_dir, scratch_root

#: Nearly all texts in a learned language are above it, and most in other languages below.
LEAST_KNOWN_SHARE = 0.5


def _guarded(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """Apply ``work``, which keeps or drops rows, and return the columns of ``docs`` as they were.

    All but the ``used`` columns have other names meanwhile, so that columns which ``work`` adds can't
    replace them.
    """
    hidden = {c: f"kept_{i}" for i, c in enumerate(docs.columns) if c not in used}
    return work(docs.withColumnsRenamed(hidden)).select(*(F.col(hidden.get(c, c)).alias(c) for c in docs.columns))


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose words no learned language explains.

    If no document names its language, none can be learned, and all with letters are kept.
    """
    checkpoint_dir(spark)
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("known_share") >= LEAST_KNOWN_SHARE)
    return _guarded(docs, lambda df: language_id.identify(df, model, with_known_share=True).where(known), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labels, finds toxic."""
    checkpoint_dir(spark)
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _guarded(docs, lambda df: toxicity.score(df, model).where("predicted = 0"), "text")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by similar texts, and one row per id.

    Rows without an id get one from their content for the comparison, larger than usual ids.
    """
    checkpoint_dir(spark)

    def one_of_each(df: DataFrame) -> DataFrame:
        own = F.xxhash64(*df.columns).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
        named = df.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), own))
        others = jaccard_join.link_similar(named, "_id").where("component_id <> doc_id").select(F.col("doc_id").alias("_id")).distinct()
        return named.join(others, "_id", "left_anti").dropDuplicates(["_id"])

    return _guarded(docs, one_of_each, "doc_id", "text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that large sources, languages and topics weigh less."""
    checkpoint_dir(spark)
    draw = lambda df: source_mixing.mix_sources(df.withColumn("topic", source_mixing.topic_of()), MIXTURE, source_mixing.count_words())
    return _guarded(docs, draw, "doc_id", "source", "lang", "text")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ids are packed as little-endian unsigned 32-bit integers."""
    docs = docs.select("doc_id", "source", "lang", "text")
    encoded = byte_pairs.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language ID", keep_known_language),
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("mixture", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored as Parquet and read back."""
    checkpoint_dir(spark)
    folder = scratch_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for position, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{position}")
        docs = spark.read.parquet(f"{folder}/{position}")
    return docs
