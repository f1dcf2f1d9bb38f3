"""Tests for tokenization and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    SAMPLE_DIR,
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    read_sample_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import OpenWindows, Piece, pack_sequences, explode_pieces
from tillhouse.llm.tokenizing import Encoder, read_tokenizer

TOKENIZER_JSON = read_tokenizer(queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
FRAGMENTS = [*"  \n\taéà  \x85中1.", "the", "'s", "<|endoftext|>"]


def encode_reference(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [
        text_token_ids.tolist() for text_token_ids in np.split(token_ids, offsets[1:-1])
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_reference_tokenizer(texts):
    assert encode_texts(ENCODER, texts) == [encode_reference(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    texts = ["Two  Words", "", "é!"]
    assert encode_texts(Encoder(tokenizer_json), texts) == [
        encode_reference(text, Tokenizer.from_str(tokenizer_json)) for text in texts
    ]


def test_piece_placement_minimizes_sum_of_squares():
    capacity, rng, levels = 20, random.Random(1), []
    windows = OpenWindows(capacity)

    def placement_cost(level, size):
        counts = Counter(levels) - Counter([level]) + Counter([level + size])
        return sum(
            count**2 for fill_level, count in counts.items() if fill_level < capacity
        )

    for _ in range(2000):
        size = rng.randint(1, 15)
        level = windows.best_level(size)
        assert placement_cost(level, size) == min(
            placement_cost(candidate, size)
            for candidate in {0, *levels}
            if candidate + size <= capacity
        )
        assert bool(windows.place(Piece(0, 0, size, 0, np.zeros(size)))) == (
            level + size == capacity
        )
        levels = list(
            (
                Counter(levels)
                - Counter([level])
                + Counter([level + size])
                - Counter([capacity])
            ).elements()
        )
    assert windows.count == len(levels) < 30


def test_sample_tokens_are_packed_exactly_once_with_minimal_padding(spark):
    manifest = queries.packed_documents(spark, SAMPLE_DIR)
    pieces = manifest.collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    expected = {
        row["doc_id"]: np.array([*encode_reference(row["text"]), 0], "<u4")
        for row in read_sample_rows("documents")
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert (
        max(sequence_lengths.values()) == 1024
        and 1024 * len(sequence_lengths) - sequence_lengths.total() < 1024
    )
    assert "Exchange" not in get_physical_plan(manifest)


@pytest.mark.parametrize("top_up", [True, False])
def test_edge_case_texts_round_trip_through_packing(harsh_spark, top_up):
    docs = add_conflicting_columns(
        documents(harsh_spark, enumerate(make_edge_case_texts()))
    )
    unpacked_tokens = defaultdict(list)
    sequences = pack_sequences(
        docs, TOKENIZER_JSON, capacity=50, end_id=7, top_up=top_up, max_open=2
    )
    for piece in sorted(
        explode_pieces(sequences).collect(), key=lambda piece: piece.start
    ):
        assert top_up or piece.start % 50 == 0
        unpacked_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert unpacked_tokens == {
        doc_id: [*encode_reference(text), 7]
        for doc_id, text in enumerate(make_edge_case_texts())
    }


@pytest.mark.parametrize("rows, ids", [(3, [0, 0, 0, 9, 9, 9]), (4, [0, 0, 0, 0])])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, rows, ids):
    docs = documents(spark, [(None, None), *[(1, "")] * (rows - 1)], partitions=1)
    [sequence] = pack_sequences(docs, TOKENIZER_JSON, capacity=6, pad_id=9).collect()
    assert sequence.n_tokens == len({piece.row_id for piece in sequence.pieces}) == rows
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids
