"""Compute shingle sets and MinHash signatures for a batch of texts."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    hash_words,
)

_SIGNATURE_MISS_RATE = 1e-7


class MinHash(NamedTuple):
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two documents are similar if the Jaccard similarity of their shingle sets is at least ``percent`` percent. A pair
    with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``: by default 6 in 100,000 at
    0.8 and 3 in 10 million at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 6
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets.

        Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words produces a single shingle, and
        a text with no words produces none.
        """
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.firsts)
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(lengths + padding)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = hash_words(words)
        counts = np.maximum(lengths - padding, lengths > 0)
        shingles = hash_ngrams(padded, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], offsets - np.searchsorted(
            np.flatnonzero(~is_first), offsets
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per set, using ``bands * band_rows`` multiply-add hash functions.

        One byte per minimum is enough to test for agreement (b-bit MinHash; Li and König, 2010).
        """
        num_hashes = self.bands * self.band_rows
        multipliers, addends = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, num_hashes), dtype=np.uint32
        )
        keys = (shingles >> 32).astype(np.uint32)
        is_nonempty = np.diff(offsets) > 0
        hashes = np.empty_like(keys)
        starts = offsets[:-1][is_nonempty]
        min_hashes = np.empty((num_hashes, len(starts)), np.uint32)
        for row, multiplier, addend in zip(min_hashes, multipliers | 1, addends):
            np.multiply(keys, multiplier, out=hashes)
            hashes += addend
            np.minimum.reduceat(hashes, starts, out=row)
        signatures = np.zeros((len(is_nonempty), num_hashes), np.uint8)
        signatures[is_nonempty] = ((min_hashes * GOLDEN_RATIO_64) >> 56).T
        return signatures

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature positions, for a false negative rate of at most 1e-7."""
        num_hashes = self.bands * self.band_rows
        match_prob = self.percent / 100
        cumulative_prob = 0.0
        for matches in range(num_hashes if match_prob < 1 else 0):
            log_comb = math.log(math.comb(num_hashes, matches))
            cumulative_prob += math.exp(
                log_comb
                + matches * math.log(match_prob)
                + (num_hashes - matches) * math.log1p(-match_prob)
            )
            if cumulative_prob > _SIGNATURE_MISS_RATE:
                return matches
        return num_hashes

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full, non-empty shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def compute_set_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 16-byte fingerprint for each shingle set."""
    sums = [
        np.diff(np.cumsum(np.append(np.uint64(0), values))[offsets])
        for values in (shingles, mix64(shingles))
    ]
    return np.stack(sums, axis=1).view(np.uint8)
