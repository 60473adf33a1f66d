"""Vectorised word tokenization. Operates directly on UTF-8 bytes, since every separator is ASCII."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starmart.llm.common.arrays import (
    lengths_to_offsets,
    hash_pairs,
    concat_ranges,
    sliding_reduce,
)

# Lookup tables of word bytes: digits, letters and non-ASCII bytes; or everything except ASCII whitespace.
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as a ragged array of indices into the batch's vocabulary."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    # The concatenated texts and the byte offsets of each word.
    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, n: int = 1) -> np.ndarray:
        """Hash the word n-gram at each position. Only those at `windows(n)` lie within a single text."""
        return sliding_reduce(hash_strings(self.vocabulary)[self.ids], n, hash_pairs)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of the word n-grams within each text, as a ragged array."""
        counts = np.maximum(self.counts - n + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


def split_words(
    texts: pa.Array | pa.ChunkedArray, word_bytes: bytes, *, lower: bool
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of `word_bytes`. `lower` lowercases A-Z only. Null texts have no words."""
    data, offsets = text_bytes(texts)
    data = data.lower() if lower else data
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words_and_separators = slice_strings(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = words_and_separators.take(
        np.arange(0, len(words_and_separators), 2)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        encoded.dictionary,
        data,
        starts,
        ends,
    )


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def slice_strings(data: bytes, offsets: np.ndarray) -> pa.LargeStringArray:
    """Return zero-copy slices of UTF-8 `data` between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
