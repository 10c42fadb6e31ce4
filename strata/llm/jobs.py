"""Runnable jobs of this package: each reads whole tables from a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    byte_pairs,
    inner_product_search,
    jaccard_join,
    language_id,
    projected_neighbours,
    quality_model,
    sharding,
    simhash_join,
    source_mixing,
    token_store,
    toxicity,
)
from strata.llm.vector_codes import compress_vectors
from strata.session import checkpoint_dir, scratch_root

#: Powers that flatten the shares of the largest sources, languages and topics.
MIXTURE = {"source": 0.7, "lang": 0.8, "topic": 0.9}
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The part of 0 to parts - 1 that a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def largest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every 50th vector, components in steps of 1/256."""
    vectors = _table(spark, source_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256))).alias("steps")
    )
    found = inner_product_search.largest_inner_products(vectors.where("vec_id % 50 = 0"), vectors, "vec_id", "steps", 5)
    return found.withColumnRenamed("id", "vec_id")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a corpus with flattened shares of sources, languages and topics."""
    docs = _table(spark, source_dir, "documents")
    docs = docs.select("doc_id", "source", "lang", source_mixing.topic_of().alias("topic"), source_mixing.count_words().alias("n_words"))
    return source_mixing.mix_sources(docs, MIXTURE, F.col("n_words"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, of 256."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "n_chars")
    return sharding.assign_shards(docs, SHARDS)


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every 20th vector."""
    vectors = _table(spark, source_dir, "embeddings")
    found = projected_neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, "vec_id", "embedding", 20)
    return found.withColumnRenamed("id", "vec_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether it passes."""
    trusted = _table(spark, source_dir, "labels").where("quality = 1")
    return quality_model.judge_quality(_table(spark, source_dir, "documents"), trusted)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(fold(4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    decoded = byte_pairs.decode(byte_pairs.encode(docs, ranks).select("doc_id", "token_ids"), ranks)
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of documents that each document is linked to by similar texts."""
    return jaccard_join.link_similar(_table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, source_dir, "labels").where(fold(5) != 0))
    return toxicity.score(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to compact files and read back where and what they are."""
    docs = _table(spark, source_dir, "documents")
    path = scratch_root(spark, "tokens")
    token_store.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the group that it belongs to by close fingerprints."""
    return simhash_join.link_by_fingerprint(_table(spark, source_dir, "documents"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 16-byte code for every vector, its error and that of all vectors with the same label."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = compress_vectors(vectors)
    values = ",".join(map(str, codebooks.ravel().tolist()))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(values).cast("binary"), 256).alias("codebooks_sha256")
    )
