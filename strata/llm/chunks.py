"""Tokenize texts through a cache of the chunks between single spaces.

Byte-level tokenizers first split a text by a pattern under which a space between two other visible
characters always starts a new piece, and pieces are encoded independently. So the ids of a text are
those of its chunks, each with its leading space, one after another, and a chunk that occurs again
needs no second encoding. Texts with other white space beside a space are encoded as a whole.

Arrow finds the distinct chunks of many texts and puts the ids of all chunks in a row, so Python only
touches each distinct chunk once per slice of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000
SIGNS, LAST_LATIN = ",.;:!?", "\u024f"


class ChunkEncoder:
    """``encode(texts)`` returns the packed ids of each text; results of about ``most`` chunks are kept.

    ``encode_chunks`` may be a faster way for texts that begin with a space and have no other white
    space at either end.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[bytes]],
        most: int = 150_000,
        encode_chunks: Callable[[list[str]], list[bytes]] | None = None,
    ):
        self.encode, self.encode_chunks, self.known, self.most = encode, encode_chunks or encode, {}, most
        self.signs = dict(zip(SIGNS, encode(list(SIGNS))))

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The packed ids of each text, in order; a null text counts as empty."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, "right"))
            last = max(last, first + 1)
            yield from self._some(pc.fill_null(texts.slice(first, last - first), ""))
            first = last

    def _ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of distinct chunks with a leading space. A sign after a letter begins a new piece,
        so words are looked up without the one that follows them."""
        if len(self.known) > self.most:
            self.known.clear()
        words = [c[:-1] if c[-1] in self.signs and "A" <= c[-2:-1] <= LAST_LATIN and c[-2].isalpha() else c for c in chunks]
        new = list(set(words).difference(self.known))
        self.known.update(zip(new, self.encode_chunks([" " + word for word in new])))
        known, signs = self.known, self.signs
        return [known[word] if word is chunk else known[word] + signs[chunk[-1]] for word, chunk in zip(words, chunks)]

    def _some(self, texts: pa.Array) -> Iterator[bytes]:
        split = pc.split_pattern(texts.cast(pa.large_string()), " ")
        cuts = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        chunks, at = coded.dictionary, coded.indices.to_numpy()
        length = pc.binary_length(chunks)
        odd = pc.or_(pc.equal(length, 0), pc.less(pc.binary_length(pc.utf8_trim_whitespace(chunks)), length)).to_numpy(zero_copy_only=False)
        whole = np.logical_or.reduceat(odd[at], cuts[:-1])
        chunks = chunks.to_numpy(zero_copy_only=False)

        inner = np.repeat(~whole, np.diff(cuts))
        inner[cuts[:-1]] = False  # a text's first chunk has no leading space
        needed = np.zeros(len(chunks), bool)
        needed[at[inner]] = True
        ids = np.full(len(chunks), b"", object)
        ids[needed] = self._ids(chunks[needed].tolist())
        packed = pa.array(ids, pa.large_binary()).take(pa.array(at))
        _, offsets, content = packed.buffers()
        offsets, content = np.frombuffer(offsets, np.int64), memoryview(content or b"")
        begins, ends = offsets[cuts[:-1] + 1].tolist(), offsets[cuts[1:]].tolist()

        heads = chunks[at[cuts[:-1]]]
        for i in np.flatnonzero(whole).tolist():
            heads[i] = texts[i].as_py()
        for head, alone, begin, end in zip(self.encode(heads.tolist()), whole.tolist(), begins, ends):
            yield head if alone else head + content[begin:end]
