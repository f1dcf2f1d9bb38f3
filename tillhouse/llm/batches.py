"""Vectorised NumPy helpers for processing Arrow batches of text on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = 0x20
_ROW_OVERHEAD_BYTES = 64

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def slices(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of text, to bound memory use per slice."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        for start, end in pairwise(
            [*find_run_starts(cumulative_bytes // size), len(batch)]
        ):
            yield batch.slice(start, end - start)
            # Arrow's allocator would otherwise retain the memory used for a slice for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from data and offsets buffers. The inverse of ``strings_to_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert non-null Arrow strings to Python strings. Invalid UTF-8, which Spark allows, is replaced with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, each padded with a space on both sides."""
    joined = "".join(f" {text} " for text in texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a strided view whose item ``i`` is the uint64 starting at byte ``i``, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=1
    )


class WordBatch(NamedTuple):
    """The words of a batch of texts, stored as a flat byte buffer with offsets.

    ``data`` holds each word followed by one space. Word ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and text ``t``
    has the words from ``firsts[t]`` to ``firsts[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts on ASCII whitespace."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = strings_to_buffers(pc.binary_join_element_wise(texts, empty, space))
    is_whitespace = (data == SPACE_BYTE) | ((data >= 0x09) & (data <= 0x0D))
    follows_word = np.roll(~is_whitespace, 1)
    word_ends = np.flatnonzero(is_whitespace & follows_word)
    normalised = data.copy()
    normalised[word_ends] = SPACE_BYTE
    normalised = normalised[~is_whitespace | follows_word]
    return WordBatch(
        normalised,
        np.concatenate(([0], np.flatnonzero(normalised == SPACE_BYTE) + 1)),
        np.searchsorted(word_ends, offsets),
    )


def hash_words(words: WordBatch) -> np.ndarray:
    """Compute a 64-bit hash of each word, using all of its bytes."""
    view = sliding_uint64_view(words.data)
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds) - 1
    hashes = mix64(
        (view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_word_indices = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_chunks = (
        view[starts[word_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        mix64(tail_chunks - chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute an n-gram hash for each window of ``n`` consecutive hashes."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for shift in range(1, n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


class BoundedCache:
    """Memoise an expensive function of strings, clearing the cache once it exceeds ``size`` bytes."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], size: int = 48 << 20):
        self._compute, self._size = compute, size
        self._keys = self._values = None

    def __call__(self, unique_keys: pa.Array) -> pa.Array:
        if self._keys is None or self._keys.nbytes + self._values.nbytes > self._size:
            self._keys, self._values = unique_keys, self._compute(unique_keys)
            return self._values
        # Build the hash table on the requested keys, which are far fewer than the cached keys.
        request_indices = pc.index_in(self._keys, unique_keys).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(unique_keys), -1)
        cache_indices[request_indices[hit_indices]] = hit_indices
        is_miss = cache_indices < 0
        missing_keys = unique_keys.filter(is_miss)
        cache_indices[is_miss] = len(self._keys) + np.arange(len(missing_keys))
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        self._values = pa.concat_arrays([self._values, self._compute(missing_keys)])
        return self._values.take(cache_indices)
