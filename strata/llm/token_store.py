"""Token ids of a corpus in compact files that give quick access to single documents.

Texts are encoded in ascending order of their key. Each document's ids are one zstandard frame,
compressed with a dictionary that is trained on id arrays and shared by all documents, because short
documents alone hold too little to learn from. A pack is one row that joins the frames of a few
hundred documents with their keys, byte offsets, token counts and the dictionary's hash. So a reader
takes the dictionary once, finds a pack by its first and last key and decompresses one frame.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.chunks import ChunkEncoder

PACK_DOCUMENTS = 500
PACK_BYTES = 8_000_000
DICTIONARY_BYTES = 65_536
JOINED_CHUNKS = 200

PACKS = (
    "part int, part_start long, first_key long, last_key long, keys array<long>, tokens array<long>, "
    "offsets array<long>, dictionary string, frames binary"
)


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> ChunkEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    (tab,) = np.frombuffer(encode(["\t"])[0], "<u4")

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        """Many chunks as one text: a tab before a space is a piece of its own, so its id parts them."""
        result = []
        for first in range(0, len(chunks), JOINED_CHUNKS):
            some = chunks[first : first + JOINED_CHUNKS]
            (joined,) = tokenizer.encode_batch_fast(["\t".join(some) + "\t"], add_special_tokens=False)
            ids = np.array(joined.ids, "<u4")
            ends = np.flatnonzero(ids == tab)
            if len(ends) == len(some):
                packed, ends = ids.tobytes(), (4 * ends).tolist()
                result += [packed[begin:end] for begin, end in zip([0, *(end + 4 for end in ends)], ends)]
            else:  # some chunk has a tab inside
                result += encode(some)
        return result

    return ChunkEncoder(encode, 500_000, encode_chunks)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 0, sample: int = 2_000
) -> None:
    """Encode every whole text, append ``end_id`` and write the packs to ``path`` in key order.

    The dictionary is trained on at most ``sample`` texts of up to 20,000 characters. A null text is
    empty, so its document holds the end id only. Rows with equal keys are ordered by their text;
    rows without a key come first. Other columns are not stored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())  # as large as the vocabulary
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    drawn = rows.where(F.length("text").between(1, 20_000)).orderBy(F.xxhash64("key"), "key").limit(sample).select("text")
    content = _dictionary([x + end for x in _encoder(shared.value)(drawn.toArrow().column("text").combine_chunks())])
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "dictionary string, content binary").write.parquet(f"{path}/dictionary")

    def pack(batches):
        encode = _encoder(shared.value)
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content), write_content_size=True)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            keys, first = batch.column("key").to_pylist(), 0
            frames, tokens, offsets = [], [], [0]
            for last, ids in enumerate(encode(batch.column("text")), 1):
                frames.append(squeeze.compress(ids + end))
                tokens.append(len(ids) // 4 + 1)
                offsets.append(offsets[-1] + len(frames[-1]))
                if last == len(keys) or len(frames) == PACK_DOCUMENTS or offsets[-1] >= PACK_BYTES:
                    row = [part, start, keys[first], keys[last - 1], keys[first:last], tokens, offsets, digest, b"".join(frames)]
                    yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, PACK_TYPES)], PACK_NAMES)
                    start, first = start + sum(tokens), last
                    frames, tokens, offsets = [], [], [0]

    rows = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    rows.mapInArrow(pack, PACKS).write.parquet(f"{path}/packs")


_LONGS = pa.list_(pa.int64())
PACK_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), _LONGS, _LONGS, _LONGS, pa.string(), pa.binary()]
PACK_NAMES = [column.split()[0] for column in PACKS.split(", ")]


def _unpack(packs: DataFrame, path: str, wanted: int | None = None) -> DataFrame:
    """One row per document: key, start (within the pack's task), n_tokens, ids."""
    content = packs.sparkSession.read.parquet(f"{path}/dictionary").first()
    shared = packs.sparkSession.sparkContext.broadcast((content["dictionary"], bytes(content["content"])))

    def apply(batches):
        digest, content = shared.value
        expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError("the pack was compressed with another dictionary")
                start = row["start"] + np.cumsum([0, *row["tokens"]])
                chosen = [i for i, key in enumerate(row["keys"]) if wanted is None or key == wanted]
                cuts, frames = row["offsets"], memoryview(row["frames"])
                for first in range(0, len(chosen), 100):
                    some = chosen[first : first + 100]
                    ids = [expand.decompress(frames[cuts[i] : cuts[i + 1]]) for i in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["keys"][i] for i in some], pa.int64()), pa.array(start[some]), pa.array([row["tokens"][i] for i in some], pa.int64()), pa.array(ids, pa.binary())],
                        ["key", "start", "n_tokens", "ids"],
                    )

    return packs.mapInArrow(apply, "key long, start long, n_tokens long, ids binary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document from the files: key, start (ids of all documents before it), n_tokens and ids
    as little-endian unsigned 32-bit integers, the end id included."""
    packs = spark.read.parquet(f"{path}/packs")
    parts = packs.groupBy("part").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per writing task
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    packs = packs.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("part_start"))
    return _unpack(packs.select("start", "keys", "tokens", "offsets", "dictionary", "frames"), path)


def read_document(spark: SparkSession, path: str, key: int) -> DataFrame:
    """The token ids of one document; only packs whose key range holds it are read."""
    packs = spark.read.parquet(f"{path}/packs").where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    packs = packs.select(F.col("part_start").alias("start"), "keys", "tokens", "offsets", "dictionary", "frames")
    return _unpack(packs, path, key).select("key", "n_tokens", "ids")
