"""Utilities for splitting UTF-8 text into words, hashing n-grams and merging spans."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def folded(text: bytes) -> bytes:
    """Lowercase A-Z and replace each non-alphanumeric ASCII character with a space."""
    return text.translate(_NORMALIZATION_TABLE)


def mark_run_starts(*fields: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first record and each record that differs from the previous one."""
    is_run_start = np.ones(len(fields[0]), bool)
    is_run_start[1:] = np.any([field[1:] != field[:-1] for field in fields], axis=0)
    return is_run_start


def combined_hash(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Compute an element-wise, order-sensitive 64-bit hash of equal-length integer arrays."""
    combined = np.full(len(arrays[0]), _ODD_MULTIPLIER)
    shifted = np.empty_like(combined)
    for array in arrays:
        combined ^= array.view(np.uint64)
        combined *= _ODD_MULTIPLIER
        combined ^= np.right_shift(combined, 32, out=shifted)
    return combined.view(np.int64)


class HashedTexts(NamedTuple):
    """Dictionary-encoded texts: a 64-bit hash per distinct word, all word ``codes`` in order, and word counts."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray) -> "HashedTexts":
        """Split UTF-8 texts on ASCII whitespace and hash the words."""
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.binary()).view(pa.string()))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().view(pa.binary()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return cls(
            np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64).view(
                np.int64
            ),
            encoded.indices.to_numpy().astype(np.int64),
            words.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        )

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for every word in that text."""
        return np.repeat(text_values, self.lengths)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.codes)) - self.per_word(
            np.cumsum(self.lengths) - self.lengths
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the word n-grams within each text, and a mask of the words that end an n-gram."""
        hashes, width = self.vocabulary[self.codes], 1
        while step := min(width, n - width):
            hashes = combined_hash([hashes[:-step], hashes[step:]])
            width = width + step
        is_ngram_end = self.positions() >= n - 1
        return hashes[is_ngram_end[n - 1 :]], is_ngram_end


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
