"""Byte-pair encoding in linear time, and decoding.

Merging pairs one after another takes longer the longer a piece is. Instead, an Aho-Corasick
automaton finds all tokens in a piece at once (bytes stand as Latin-1 characters there), and the
encoder walks from left to right with the longest token that may follow the last one. Two tokens may
stand side by side if merging their joined bytes would give just these two; that is worked out from
the merges the tokens were made by, and remembered. A dead end is left by trying the next shorter
token, and no position is entered again once it proved dead. The result is the one of the merges.
"""

from __future__ import annotations

import base64
import functools

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.chunks import ChunkEncoder

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(ranked: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, given as lines of base64 bytes and rank."""
    lines = (line.split() for line in ranked.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TokenBytes:
    """Decoder: the bytes of all tokens in one array."""

    def __init__(self, ranked: bytes):
        tokens = sorted((rank, token) for token, rank in read_ranks(ranked).items())
        self.ids = np.array([rank for rank, _ in tokens], np.uint32)
        self.lengths = np.array([len(token) for _, token in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.content = np.frombuffer(b"".join(token for _, token in tokens), np.uint8)

    def decode(self, packed: bytes) -> bytes:
        """Copies each token's bytes out of one array of all tokens; an unknown id raises."""
        at = np.searchsorted(self.ids, ids := np.frombuffer(packed, "<u4"))
        if len(ids) and (at.max() == len(self.ids) or (self.ids[at] != ids).any()):
            raise ValueError("an id is not in the vocabulary")
        size = self.lengths[at]
        shift = self.begins[at] - (np.cumsum(size) - size)
        return self.content[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


ROWS_AT_ONCE = 1_000


class BytePairs:
    """Encoder for ranked tokens."""

    def __init__(self, ranked: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(ranked)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.reach = max(self.sizes.values())
        self.shorter = {rank: self._prefix(token) for rank, token in self.tokens.items()}
        self.fits: dict[int, bool] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank in sorted(self.tokens):
            self.parts[rank] = self._made_from(rank)
        self.pieces: dict[str, bytes] = {}

    def _prefix(self, token: bytes) -> int:
        """The longest other token that this one starts with; -1 if there is none."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1)

    def _made_from(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives this one; None for single bytes."""
        token = self.tokens[rank]
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            if left < rank and right < rank and self._may_follow(left, right, rank):
                return left, right
        return None

    def _may_follow(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether merges of rank under ``limit`` leave a border between the two tokens.

        Undo the merges on both sides of the border, latest first: if the tokens then beside the
        border could merge earlier than the merge just undone, the border would have vanished.
        """
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                limit, left = left, a[1]
            else:
                limit, right = right + 1, b[0]  # of equal merges, the left one comes first

    def _piece(self, text: str) -> list[int]:
        piece = text.encode("utf-8", "replace")
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, n = piece.decode("latin-1"), len(piece)
        alive, tokens, here = bytearray(b"\1") * (n + 1), [], 0
        longest, sizes, shorter, fits, reach = self.automaton.iter_long, self.sizes, self.shorter, self.fits, self.reach
        token = next(longest(text[:reach]))[1]
        while True:
            while token >= 0:
                end = here + sizes[token]
                if alive[end]:
                    if not tokens:
                        break
                    pair = tokens[-1] << 32 | token
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) > 2_000_000:
                            fits.clear()
                        fit = fits[pair] = self._may_follow(tokens[-1], token)
                    if fit:
                        break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                if end == n:
                    return tokens
                here = end
                token = next(longest(text[here : here + reach]))[1]
            else:
                alive[here] = 0
                token = tokens.pop()
                here -= sizes[token]
                token = shorter[token]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        packed = []
        for piece in self.pattern.findall(text):
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.pieces) > 120_000:
                    self.pieces.clear()
                ids = np.array(self._piece(piece), "<u4").tobytes()
                if len(piece) < 100:
                    self.pieces[piece] = ids
            packed.append(ids)
        return b"".join(packed)


@functools.lru_cache(maxsize=2)
def _encoder(ranked: bytes, pattern: str) -> ChunkEncoder:
    pairs = BytePairs(ranked, pattern)
    return ChunkEncoder(lambda texts: [pairs.encode(text) for text in texts])


@functools.lru_cache(maxsize=2)
def _decoder(ranked: bytes) -> TokenBytes:
    return TokenBytes(ranked)


def _with_binary(df: DataFrame, source: str, target: str, rank_file: str, convert) -> DataFrame:
    with open(rank_file, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())  # as large as the vocabulary
    kept = [f for f in df.schema.fields if f.name != target]

    def apply(batches):
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches for first in range(0, len(whole), ROWS_AT_ONCE)):
            new = pa.array(convert(shared.value, batch.column(source)), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), new], [*(f.name for f in kept), target])
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, T.StructType([*kept, T.StructField(target, T.BinaryType())]))


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Append the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. Other columns pass through; one named like the new
    column is replaced.
    """
    return _with_binary(docs, text, ids, rank_file, lambda ranked, texts: _encoder(ranked, pattern)(texts))


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Append the UTF-8 bytes that packed ids stand for; null ids count as none."""
    return _with_binary(docs, ids, decoded, rank_file, lambda ranked, packed: [_decoder(ranked).decode(x or b"") for x in packed.to_pylist()])
