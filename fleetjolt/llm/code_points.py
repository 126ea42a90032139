"""Convert between character and byte offsets in UTF-8 text without decoding it."""

from typing import NamedTuple

import numpy as np

# Minimum lead byte of two-, three- and four-byte UTF-8 sequences.
_UTF8_LEAD_THRESHOLDS = np.array([0xC0, 0xE0, 0xF0], np.uint8)


class ExceptionIndex(NamedTuple):
    """Sparse index of multibyte characters: their byte and character offsets, and a prefix sum of their extra bytes.

    ASCII characters are not indexed: between two multibyte characters, byte and character offsets differ by a constant.
    """

    byte_starts: np.ndarray
    char_starts: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, utf8_bytes: np.ndarray) -> "ExceptionIndex":
        """Build the index from a byte array of valid UTF-8."""
        starts = np.flatnonzero(utf8_bytes >= _UTF8_LEAD_THRESHOLDS[0])
        excess = np.concatenate(
            [
                [0],
                np.cumsum(
                    _UTF8_LEAD_THRESHOLDS.searchsorted(utf8_bytes[starts], "right")
                ),
            ]
        )
        return cls(starts, starts - excess[:-1], excess)

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets. Each offset must be on a character boundary."""
        return byte_offsets - self.excess[self.byte_starts.searchsorted(byte_offsets)]

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return char_offsets + self.excess[self.char_starts.searchsorted(char_offsets)]
