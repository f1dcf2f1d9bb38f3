"""Exact substring deduplication by super-k-mer partitioning, as used in k-mer counting (Deorowicz et al., 2015).

A window's minimiser is the lowest hash among its word n-grams, so equal windows have the same minimiser. Consecutive
windows that share it form a *segment* (super-k-mer), which is shuffled as one string to the minimiser's bucket: each
word is shuffled about three times, not once per window. Within a bucket, windows are sorted and compared as text, so
hash collisions cannot affect the result.

Three measures limit bucket size. Identical segments are deduplicated map-side. Hot minimisers, detected by sampling,
are not used as keys: their windows are partitioned individually by their own hash. A bucket that is still oversized
deduplicates identical segments incrementally as they arrive.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    SPACE_BYTE,
    WordBatch,
    sliding_uint64_view,
    strings_to_buffers,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    slices,
    split_words,
    buffers_to_strings,
    hash_words,
)
from tillhouse.llm.corpus import select_text_columns
from tillhouse.llm.skew import get_shuffle_partitions, left_join_by_doc_id
from tillhouse.sources.scratch import materialize

BUCKET_BYTES = 4 << 20
MAX_HOT_MINIMISERS = 1 << 16

_POSITION_COLUMNS = ("doc_id", "start", "windows")
_SEGMENT_BYTES = 256
_SAMPLE_HITS = 16


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 50,
    minimiser_words: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word in a window that also occurs earlier, in the same document or in one with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by single
    spaces as ``text``, and the ``removed`` spans of word positions. Duplicates are detected on the original input. One
    bucket is allocated per ``bucket_bytes`` of text; like ``minimiser_words``, this only affects partitioning.

    Null text is treated as empty. Rows with a null id are excluded from matching: they lose no words and cause no
    removals. Rows that share an id are treated as copies: none precedes another, and all lose the same positions.
    Texts are never truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    if min(window_words, minimiser_words, bucket_bytes) < 1:
        raise ValueError("all sizes must be positive")
    texts = select_text_columns(docs)
    duplicates = _find_repeated_windows(
        texts.where("doc_id IS NOT NULL"),
        window_words,
        min(minimiser_words, window_words),
        bucket_bytes,
    )
    span_sql = (
        f"named_struct('start', start, 'end', start + windows + {window_words - 1})"
    )
    spans = materialize(
        duplicates.groupBy("doc_id").agg(*named(spans=f"collect_list({span_sql})"))
    )
    return left_join_by_doc_id(texts, spans).mapInArrow(
        lambda batches: map(_remove_spans, slices(batches)),
        "doc_id bigint, n_words bigint, n_removed bigint, text string,"
        " removed array<struct<start: bigint, end: bigint>>",
    )


def _find_repeated_windows(
    texts: DataFrame, window_size: int, ngram_size: int, bucket_bytes: int
) -> DataFrame:
    """Return runs of duplicate windows as ``doc_id``, the ``start`` of the run, and its number of ``windows``."""
    text_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_buckets = max(text_bytes // bucket_bytes, 4 * get_shuffle_partitions(texts))
    hot_keys = texts.sparkSession.sparkContext.broadcast(
        _find_hot_minimisers(texts, window_size, ngram_size, bucket_bytes)
    )

    def partition_segments(batches):
        segments = (
            _split_into_segments(
                part, window_size, ngram_size, hot_keys.value, num_buckets
            )
            for part in slices(batches)
        )
        for batch in _coalesce_batches(segments, 6 * bucket_bytes):
            yield _compress_segments(batch, num_buckets)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in _coalesce_batches(
            map(_decompress_segments, slices(batches, bucket_bytes, "parcel")),
            6 * bucket_bytes,
        ):
            is_known_duplicate = pc.equal(pc.binary_length(batch["words"]), 0)
            yield batch.select(_POSITION_COLUMNS).filter(is_known_duplicate)
            batch = batch.filter(pc.invert(is_known_duplicate))
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            is_duplicate = _has_earlier_duplicate(pending)
            yield pending.select(_POSITION_COLUMNS).filter(is_duplicate)
            pending = pending.filter(~is_duplicate)
        yield _find_bucket_duplicates(pending, window_size)

    compressed = texts.mapInArrow(
        partition_segments, "bucket bigint, strands bigint, parcel binary"
    )
    return compressed.groupBy("bucket").applyInArrow(
        find_duplicates, "doc_id bigint, start bigint, windows bigint"
    )


def _find_hot_minimisers(
    texts: DataFrame, window_size: int, ngram_size: int, bucket_bytes: int
) -> np.ndarray:
    """Estimate from a sample which minimisers would add at least ``bucket_bytes`` of segments to their bucket."""

    def extract_minimisers(batches):
        for part in slices(batches):
            words = split_words(part["text"])
            minimisers = _compute_minimisers(
                hash_words(words), window_size, ngram_size
            )[_get_window_starts(words, window_size)]
            yield pa.record_batch(
                {"minimiser": minimisers[find_run_starts(minimisers)].view(np.int64)}
            )

    sample_modulus = max(bucket_bytes // (_SEGMENT_BYTES * _SAMPLE_HITS), 1)
    sample = texts.where(f"pmod(xxhash64(doc_id), {sample_modulus}) = 0").mapInArrow(
        extract_minimisers, "minimiser bigint"
    )
    frequent = sample.groupBy("minimiser").count().where(f"count >= {_SAMPLE_HITS}")
    most_frequent = frequent.orderBy("count", "minimiser", ascending=False).limit(
        MAX_HOT_MINIMISERS
    )
    return most_frequent.toArrow()["minimiser"].to_numpy().view(np.uint64)


def _get_window_starts(words: WordBatch, window_size: int) -> np.ndarray:
    return concat_ranges(
        words.firsts[:-1], np.maximum(np.diff(words.firsts) - window_size + 1, 0)
    )


def _compute_minimisers(
    hashes: np.ndarray, window_size: int, ngram_size: int
) -> np.ndarray:
    """Compute the minimiser of the window starting at each word, as a sliding minimum by range doubling."""
    minima = hash_ngrams(hashes, ngram_size)
    covered = 1
    while step := min(covered, window_size - ngram_size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.large_binary(),
    )


def _split_into_segments(
    part: pa.RecordBatch,
    window_size: int,
    ngram_size: int,
    hot_keys: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    words = split_words(part["text"])
    hashes = hash_words(words)
    starts = _get_window_starts(words, window_size)
    keys = _compute_minimisers(hashes, window_size, ngram_size)[starts]
    if (is_hot := np.isin(keys, hot_keys)).any():
        keys[is_hot] = hash_ngrams(hashes, window_size)[starts[is_hot]]
    is_doc_start = np.zeros(len(words.bounds), bool)
    is_doc_start[words.firsts] = True
    run_starts = np.flatnonzero((keys != np.roll(keys, 1)) | is_doc_start[starts])
    window_counts = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    doc_indices = np.searchsorted(words.firsts, starts, "right") - 1
    return pa.record_batch(
        {
            "bucket": (mix64(keys[run_starts]) % num_buckets).astype(np.int64),
            "doc_id": part["doc_id"].take(doc_indices),
            "start": starts - words.firsts[doc_indices],
            "windows": window_counts,
            "words": _extract_substrings(
                words.data,
                words.bounds[starts],
                words.bounds[starts + window_counts + window_size - 1],
            ),
        }
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine the input into non-empty batches of about ``target_bytes`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def _has_earlier_duplicate(segments: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the segments or windows whose exact text also occurs at an earlier position."""
    codes = segments["words"].dictionary_encode().indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    starts = segments["start"].to_numpy()
    order = np.flatnonzero(np.bincount(codes)[codes] > 1)
    order = order[np.lexsort((starts[order], doc_ids[order], codes[order]))]
    run_starts = find_run_starts(codes[order])
    earliest = np.repeat(order[run_starts], np.diff(run_starts, append=len(order)))
    is_duplicate = np.zeros(len(codes), bool)
    is_duplicate[order] = (doc_ids[order] != doc_ids[earliest]) | (
        starts[order] != starts[earliest]
    )
    return is_duplicate


def _compress_segments(segments: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Compress the segments into one payload per bucket.

    Segments already known to be duplicates are shuffled without their text and bucketed by document id.
    """
    is_duplicate = _has_earlier_duplicate(segments)
    doc_buckets = (
        mix64(segments["doc_id"].to_numpy().view(np.uint64)) % num_buckets
    ).astype(np.int64)
    bucket_ids = np.where(is_duplicate, doc_buckets, segments["bucket"].to_numpy())
    order = np.argsort(bucket_ids, kind="stable")
    data, offsets = strings_to_buffers(
        segments["words"].take(pa.array(order, mask=is_duplicate[order]))
    )
    metadata = np.stack(
        [
            *(segments[name].to_numpy()[order] for name in _POSITION_COLUMNS),
            np.diff(offsets),
        ],
        axis=1,
    )
    metadata_bytes = metadata.astype("<i8").view(np.uint8)
    starts = find_run_starts(bucket_ids[order])
    ends = np.append(starts[1:], len(order))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        # Integers compress best when byte-transposed and stored in a separate block from the text.
        stream = compressor.compressobj(
            size=metadata_bytes[start:end].size + int(offsets[end] - offsets[start])
        )
        payloads.append(
            b"".join(
                (
                    stream.compress(metadata_bytes[start:end].T.tobytes()),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                    stream.compress(data[offsets[start] : offsets[end]]),
                    stream.flush(),
                )
            )
        )
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]],
            "strands": ends - starts,
            "parcel": payloads,
        }
    )


def _decompress_segments(parcels: pa.RecordBatch) -> pa.RecordBatch:
    row_bytes = 8 * (len(_POSITION_COLUMNS) + 1)
    decompressor = zstandard.ZstdDecompressor()
    metadata_chunks = []
    text_chunks = []
    for num_segments, payload in zip(
        parcels["strands"].to_pylist(), parcels["parcel"].to_pylist()
    ):
        content = np.frombuffer(decompressor.decompress(payload), np.uint8)
        metadata_chunks.append(
            content[: row_bytes * num_segments].reshape(row_bytes, num_segments)
        )
        text_chunks.append(content[row_bytes * num_segments :])
    *columns, lengths = (
        np.ascontiguousarray(np.concatenate(metadata_chunks, axis=1).T).view("<i8").T
    )
    texts = buffers_to_strings(np.concatenate(text_chunks), lengths_to_offsets(lengths))
    return pa.record_batch({**dict(zip(_POSITION_COLUMNS, columns)), "words": texts})


def _find_bucket_duplicates(
    segments: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    """Return the runs of windows in a bucket's segments that duplicate an earlier window.

    Windows are sorted by a fingerprint of their first and last bytes, and ties are then compared by their full text.
    """
    data, offsets = strings_to_buffers(segments["words"])
    word_offsets = np.concatenate(([0], np.flatnonzero(data == SPACE_BYTE) + 1))
    window_counts = segments["windows"].to_numpy()
    segment_offsets = lengths_to_offsets(window_counts + window_size - 1)
    positions = concat_ranges(segment_offsets[:-1], window_counts)
    byte_starts = word_offsets[positions]
    byte_ends = word_offsets[positions + window_size]
    view = sliding_uint64_view(data)
    fingerprints = np.where(
        byte_ends - byte_starts < 8,
        0,
        view[byte_starts] * GOLDEN_RATIO_64 + view[np.maximum(byte_ends - 8, 0)],
    )
    order = np.argsort(fingerprints)
    ties = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    is_candidate = np.zeros(len(positions), bool)
    is_candidate[order[ties]] = is_candidate[order[ties + 1]] = True
    positions = positions[is_candidate]
    segment_indices = np.searchsorted(segment_offsets, positions, "right") - 1
    doc_ids = segments["doc_id"].to_numpy()[segment_indices]
    starts = (
        segments["start"].to_numpy()[segment_indices]
        + positions
        - segment_offsets[segment_indices]
    )
    texts = _extract_substrings(
        data, byte_starts[is_candidate], byte_ends[is_candidate]
    )
    is_duplicate = _has_earlier_duplicate(
        pa.record_batch({"doc_id": doc_ids, "start": starts, "words": texts})
    )
    doc_ids = doc_ids[is_duplicate]
    starts = starts[is_duplicate]
    run_starts = np.flatnonzero(
        (doc_ids != np.roll(doc_ids, 1)) | (np.diff(starts, prepend=-2) != 1)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[run_starts],
            "start": starts[run_starts],
            "windows": np.diff(run_starts, append=len(starts)),
        },
    )


def _remove_spans(part: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(part["text"])
    spans = part["spans"].flatten()
    doc_indices = np.repeat(
        np.arange(len(part)), part["spans"].value_lengths().fill_null(0).to_numpy()
    )
    total_words = words.firsts[-1]
    start_counts, end_counts = (
        np.bincount(
            np.minimum(
                words.firsts[doc_indices] + endpoint.to_numpy(),
                words.firsts[doc_indices + 1],
            ),
            minlength=total_words + 1,
        )
        for endpoint in spans.flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    is_boundary = np.diff(is_removed, prepend=False, append=False)
    is_boundary[words.firsts] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    ends = boundaries[1:][is_removed[boundaries[:-1]]]
    span_offsets = np.searchsorted(starts, words.firsts)
    doc_starts = np.repeat(words.firsts[:-1], np.diff(span_offsets))
    removed = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    output_data = words.data[
        np.repeat(~is_removed[boundaries[:-1]], np.diff(words.bounds[boundaries]))
    ]
    output_offsets = (
        words.bounds[words.firsts]
        - lengths_to_offsets(words.bounds[ends] - words.bounds[starts])[span_offsets]
    )
    return pa.record_batch(
        {
            "doc_id": part["doc_id"],
            "n_words": np.diff(words.firsts),
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "text": pc.ascii_rtrim(
                buffers_to_strings(output_data, output_offsets), " "
            ).cast(pa.string()),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), removed),
        }
    )
