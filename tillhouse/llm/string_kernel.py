"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) between words and a fixed set of landmarks.

Words with the same first character are compared by their shared three-character subsequences, with word boundaries
counted as characters. Subsequences need not be contiguous: up to three characters may be skipped, each applying a decay
factor. The cosine similarity is raised to a power, which keeps the kernel valid and makes chance overlaps negligible.
Requiring the same first character avoids false positives on benign words that contain an offensive substring.
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

MAX_SKIPPED = 3

_FEATURE_BITS = 20
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
_CHARS_PER_STEP = 4096


class SubsequenceKernel:
    """Computes word-to-landmark similarity using an inverted index from hashed subsequences to landmarks."""

    def __init__(self, landmarks: list[str], decay: float, power: int):
        self._size, self._power = len(landmarks), power
        self._decays = np.float32(decay) ** np.arange(MAX_SKIPPED + 1, dtype=np.float32)
        landmark_indices, features, weights = self._features(landmarks)
        order = np.argsort(features, kind="stable")
        self._holders = landmark_indices[order]
        self._weights = weights[order]
        self._counts = np.bincount(features, minlength=1 << _FEATURE_BITS).astype(
            np.int32
        )
        self._firsts = lengths_to_offsets(self._counts).astype(np.int32)

    def rows(self, words: list[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of a few hundred words."""
        end_offsets = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
        batch_starts = find_run_starts(end_offsets // _CHARS_PER_STEP).tolist() or [0]
        for start, end in zip(batch_starts, [*batch_starts[1:], len(words)]):
            word_indices, features, weights = self._features(words[start:end])
            counts = self._counts.take(features)
            matched = np.flatnonzero(counts)
            counts = counts[matched]
            postings = concat_ranges(self._firsts.take(features[matched]), counts)
            flat_indices = np.repeat(
                word_indices[matched] * self._size, counts
            ) + self._holders.take(postings)
            products = np.repeat(weights[matched], counts) * self._weights.take(
                postings
            )
            cosines = np.bincount(
                flat_indices, products, (end - start) * self._size
            ).astype(np.float32)
            yield cosines.reshape(end - start, self._size) ** self._power

    def _features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words as L2-normalized sparse vectors in COO format: word indices, subsequence hashes and weights."""
        code_points, offsets = to_code_points(words)
        lengths = np.diff(offsets)
        word_prefixes = np.repeat(np.arange(len(words)) << (_FEATURE_BITS + 2), lengths)
        chars_after = np.repeat(offsets[1:], lengths) - np.arange(len(code_points)) - 1
        initial_hash, first_hash, second_hash, third_hash = (
            (code_points * multiplier ^ (code_points * multiplier >> 15)) * multiplier
            for multiplier in _HASH_MULTIPLIERS
        )
        first_hash += np.repeat(initial_hash[offsets[:-1] + 1], lengths)
        keys = []
        for skipped in range(MAX_SKIPPED + 1):
            positions = np.flatnonzero(chars_after >= skipped + 2)
            outer_hash, base_keys = (
                first_hash[positions] + third_hash[positions + skipped + 2],
                word_prefixes[positions] + skipped,
            )
            keys += [
                base_keys
                + (
                    (outer_hash + second_hash[positions + 1 + gap])
                    >> (32 - _FEATURE_BITS)
                    << 2
                )
                for gap in range(skipped + 1)
            ]
        # Each key packs the word index, subsequence hash and skip count, so one sort groups by word and subsequence.
        keys = np.sort(np.concatenate(keys))
        run_starts = find_run_starts(keys >> 2)
        weights = np.add.reduceat(self._decays.take(keys & 3), run_starts)
        keys = keys[run_starts] >> 2
        word_indices = keys >> _FEATURE_BITS
        norms = np.sqrt(np.bincount(word_indices, weights * weights)).astype(np.float32)
        return (
            word_indices,
            keys & ((1 << _FEATURE_BITS) - 1),
            weights / norms.take(word_indices),
        )
