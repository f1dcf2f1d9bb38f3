"""Sequence packing of tokenized documents with the Sum-of-Squares bin packing algorithm (Csirik et al., JACM 2006).

Each document first fills as many whole context windows as it can. The remainder is placed, unsplit, at the fill level
that minimizes the sum of squared open-window counts per level. This keeps gaps of every size available, so most windows
are closed by an exact fit. Each input partition is packed online as it is read, so there is no shuffle and the order of
a data mix is preserved. A retried task produces the same sequences if it receives the same rows in the same order, as
it does when reading from files.
"""

import os
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse.llm.batches import lengths_to_offsets, slices
from tillhouse.llm.corpus import select_text_columns
from tillhouse.llm.tokenizing import Encoder

TOKEN_ID_BYTES = 4
_PIECE_FIELDS = ("doc_id", "row_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{}>>".format(
        ", ".join(f"{field}: bigint" for field in _PIECE_FIELDS)
    )
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class OpenWindows:
    """Partially filled windows, indexed by fill level."""

    def __init__(self, capacity: int):
        self.count = 0
        self._capacity = capacity
        self._by_level = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity + 1, np.int64)

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squares.

        Ties go to the highest level. Level 0 means opening a new window.
        """
        source_counts = self._counts[: self._capacity - size + 1]
        target_counts = self._counts[size:]
        # Adding a window to a level changes the sum by 2n + 1, and removing one by 1 - 2n.
        # Empty and full windows are excluded from the sum.
        delta = 2 * (target_counts - source_counts + 1)
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece no longer than the capacity, and return its window if that window is now full."""
        level = self.best_level(len(piece.ids))
        window = [*(self._take(level) if level else ()), piece]
        level += len(piece.ids)
        if level == self._capacity:
            return window
        self._by_level[level].append(window)
        self._counts[level] += 1
        self.count += 1
        return None

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows, fullest first. With ``top_up``, split the emptiest ones to fill gaps in the rest."""
        levels = np.repeat(np.arange(self._capacity + 1), self._counts)[::-1]
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.popleft()
            gap = self._capacity - sum(len(piece.ids) for piece in window)
            while top_up and gap and windows:
                piece = windows[-1].pop()
                if len(piece.ids) > gap:
                    piece, remainder = piece.cut(gap)
                    windows[-1].append(remainder)
                elif not windows[-1]:
                    windows.pop()
                window.append(piece)
                gap -= len(piece.ids)
            yield window

    def _take(self, level: int) -> list[Piece]:
        self._counts[level] -= 1
        self.count -= 1
        return self._by_level[level].pop()


def pack_sequences(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    top_up: bool = True,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``tokenizer_json`` is the content of a ``tokenizers`` JSON file. ``ids`` holds little-endian uint32 token ids, padded
    to ``capacity`` unless ``n_tokens`` is a power of two. Open windows are flushed at the end of each partition and
    whenever their count reaches ``max_open``. With ``top_up``, a flush fills all but one window by splitting a few more
    documents; without it, only documents longer than a window are split.

    ``end_id`` is appended to every document, so a null or empty text yields one token. All rows are packed, including
    those with null or duplicate ids, which a piece's ``row_id`` distinguishes. Empty input produces no sequences.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_partition(batches):
        # Each task has one core, so extra tokenizer threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        next_id = TaskContext.get().partitionId() << 32
        documents = _tokenize_batches(
            batches, Encoder(tokenizer_broadcast.value), end_id, row_ids=count(next_id)
        )
        for windows in batched(
            _pack_windows(documents, capacity, top_up, max_open),
            max((1 << 18) // capacity, 1),
        ):
            yield _build_sequence_batch(windows, next_id, capacity, pad_id)
            next_id += len(windows)

    return select_text_columns(docs).mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets and its token ``ids``."""
    piece_ids_expr = f"substring(ids, int(offset * {TOKEN_ID_BYTES} + 1), int(length * {TOKEN_ID_BYTES})) AS ids"
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    return pieces.selectExpr("sequence_id", *_PIECE_FIELDS, piece_ids_expr)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    row_ids: Iterator[int],
) -> Iterator[Piece]:
    for batch in slices(batches, 2 << 20):
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield Piece(doc_id, next(row_ids), end - start, 0, token_ids[start:end])


def _pack_windows(
    documents: Iterable[Piece], capacity: int, top_up: bool, max_open: int
) -> Iterator[list[Piece]]:
    open_windows = OpenWindows(capacity)
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        # Copy the slice so that an open window does not keep the whole batch in memory.
        if len(remainder.ids) and (
            full_window := open_windows.place(
                remainder._replace(ids=remainder.ids.copy())
            )
        ):
            yield full_window
        if open_windows.count >= max_open:
            yield from open_windows.close(top_up)
    yield from open_windows.close(top_up)


def _build_sequence_batch(
    windows: tuple[list[Piece], ...], first_id: int, capacity: int, pad_id: int
) -> pa.RecordBatch:
    padding = np.full(capacity, pad_id, np.uint32)
    token_counts, token_buffers, pieces = [], [], []
    for window in windows:
        n_tokens = 0
        for piece in window:
            pieces.append(
                (
                    piece.doc_id,
                    piece.row_id,
                    piece.start,
                    len(piece.ids),
                    piece.doc_tokens,
                    n_tokens,
                )
            )
            n_tokens += len(piece.ids)
        pad_length = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
        token_buffers.append(
            np.concatenate(
                [*(piece.ids for piece in window), padding[:pad_length]], dtype="<u4"
            ).tobytes()
        )
        token_counts.append(n_tokens)
    piece_structs = pa.StructArray.from_arrays(
        [pa.array(field, pa.int64()) for field in zip(*pieces)], _PIECE_FIELDS
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(windows)),
            "n_tokens": token_counts,
            "ids": pa.array(token_buffers, pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                lengths_to_offsets([len(window) for window in windows]).astype(
                    np.int32
                ),
                piece_structs,
            ),
        }
    )
