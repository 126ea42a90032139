"""Shingle sets and their b-bit MinHash signatures (Broder, 1997; Li and König, 2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetjolt.llm.batches import split_batch
from fleetjolt.llm.words import HashedTexts, mark_run_starts, combined_hash

SIGNATURE_SCHEMA = (
    "size bigint, digest binary, signature array<bigint>, bands array<bigint>"
)

_WORD_BITS = 64
_SHINGLES_IN_CACHE = 2**16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature computation for near-duplicate detection.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least ``min_percent``. LSH
    uses enough bands of ``band_rows`` MinHash values to keep the false negative probability within ``miss_chance``,
    and far lower for more similar pairs. A signature keeps the lowest ``bits`` bits of each MinHash value.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bits: int = 2
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not (
            1 <= self.bits <= 8 and 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "shingle_words and band_rows must be positive, bits 1 to 8, and miss_chance a probability"
            )
        if not 0 < self.min_percent <= 100 or self.hashes > 1024:
            raise ValueError(
                "min_percent must be from 1 to 100; a low one needs fewer band_rows"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands, sized to use half of the ``miss_chance`` error budget."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance / 2, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        """The number of MinHash values per signature."""
        return self.bands * self.band_rows

    @property
    def least_estimate(self) -> float:
        """The threshold ``estimate`` must exceed for a pair to be verified. Uses the other half of ``miss_chance``."""
        mismatch_prob = (1 - self.min_percent / 100) * (1 - 2**-self.bits)
        n = self.hashes
        binomial_pmf = (
            math.comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            for k in range(n + 1)
        )
        max_mismatches = sum(
            cdf < 1 - self.miss_chance / 2 for cdf in accumulate(binomial_pmf)
        )
        return 1 - (max_mismatches + 0.5) / self._differences_if_disjoint

    @property
    def _differences_if_disjoint(self) -> float:
        """The expected mismatch count for disjoint sets, allowing for random collisions in the low bits."""
        return self.hashes * (1 - 2**-self.bits)

    def estimate(self, left: str, right: str) -> str:
        """Return SQL that estimates Jaccard similarity from two signatures, corrected for random collisions."""
        num_words = math.ceil(self.hashes / _WORD_BITS)
        diff_masks = (
            " | ".join(
                f"({left}[{i}] ^ {right}[{i}])"
                for i in range(word, num_words * self.bits, num_words)
            )
            for word in range(num_words)
        )
        return f"(1 - ({' + '.join(f'bit_count({mask})' for mask in diff_masks)}) / {self._differences_if_disjoint}D)"

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the 64-bit hashes of each UTF-8 text's distinct shingles.

        Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words
        produces a single shingle, and a text with no words produces none.
        """
        words = HashedTexts.of(
            pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
        )
        hashes = words.vocabulary[words.codes]
        positions = words.positions()
        remaining = words.per_word(words.lengths) - positions
        parts = [
            np.where(remaining > shift, np.roll(hashes, -shift), 0)
            for shift in range(self.shingle_words)
        ]
        is_start = (remaining >= self.shingle_words) | (positions == 0)
        shingles = combined_hash(parts)[is_start]
        text_indices = words.per_word(np.arange(len(texts)))[is_start]
        for start, end in pairwise(
            text_indices.searchsorted(np.arange(len(texts) + 1)).tolist()
        ):
            shingles[start:end].sort()
        distinct_mask = mark_run_starts(shingles, text_indices)
        offsets = text_indices[distinct_mask].searchsorted(np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles[distinct_mask]
        )

    def sign(self, sets: pa.ListArray) -> dict[str, pa.Array]:
        """Compute the ``SIGNATURE_SCHEMA`` columns: each set's size, 128-bit digest, signature and LSH band keys.

        Signatures are packed by bit plane, lowest bit first, with each plane padded to whole 64-bit words.
        """
        minhashes = np.concatenate(
            [
                self._minima(chunk)
                for chunk in split_batch(sets, sets.value_lengths(), _SHINGLES_IN_CACHE)
            ]
        )
        padded = np.pad(
            minhashes.astype(np.uint8), [(0, 0), (0, -self.hashes % _WORD_BITS)]
        )
        planes = np.hstack(
            [np.packbits(padded >> plane & 1, axis=1) for plane in range(self.bits)]
        )
        rows = minhashes.astype(np.uint64).reshape(-1, self.band_rows).T
        bands = combined_hash([np.tile(np.arange(self.bands), len(sets)), *rows])

        shingles = sets.flatten().to_numpy()
        offsets = sets.offsets.to_numpy()
        sums = [
            np.diff(np.append(0, hashes).cumsum()[offsets])
            for hashes in (shingles, combined_hash([shingles]))
        ]
        return {
            "size": sets.value_lengths().cast(pa.int64()),
            "digest": pa.array(map(bytes, np.column_stack(sums)), pa.binary()),
            "signature": _to_equal_length_lists(
                planes.ravel().view(np.int64), len(sets)
            ),
            "bands": _to_equal_length_lists(bands, len(sets)),
        }

    def _minima(self, sets: pa.ListArray) -> np.ndarray:
        keys = (sets.flatten().to_numpy() >> 32).astype(np.uint32)
        sizes = sets.value_lengths().to_numpy()
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        multipliers = (
            np.random.RandomState(0).randint(2**32, size=self.hashes, dtype=np.uint32)
            | 1
        )
        minhashes = np.zeros((len(sets), self.hashes), np.uint32)
        permuted = np.empty_like(keys)
        minima = [
            np.minimum.reduceat(np.multiply(keys, factor, out=permuted), starts)
            for factor in multipliers
        ]
        minhashes[sizes > 0] = np.transpose(minima)
        # Mix in the high bits: a product's low bits depend only on the shingle's, so collisions would be correlated.
        return minhashes ^ minhashes >> 16


def _to_equal_length_lists(items: np.ndarray, num_lists: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(num_lists + 1, dtype=np.int32) * (len(items) // num_lists), items
    )
