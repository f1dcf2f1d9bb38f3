"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_rows_equal, get_physical_plan, to_sorted_tuples
from tests.llm.corpora import (
    SAMPLE_DIR,
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    read_sample_rows,
    split_on_whitespace,
)
from tillhouse.llm import queries
from tillhouse.llm.mixing import plan_mix


def compute_reference_targets(sizes, weights, budget, max_epochs):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: max_epochs * sizes[source]
            for source in remaining
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def assert_meets_targets(usage_df, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = compute_reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    sampled_words = Counter()
    usage_rows = usage_df.collect()
    assert sorted((row.doc_id, row.size) for row in usage_rows) == sorted(
        (row[0], len(split_on_whitespace(row[1]))) for row in rows
    )
    for row in usage_rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(2)
    return [
        (doc_id, "w " * rng.randrange(60), rng.choices("abc", (8, 3, 1))[0])
        for doc_id in range(600)
    ]


def test_sample_data_meets_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("documents")
    ]
    usage_df = queries.source_mix(spark, SAMPLE_DIR)
    assert_meets_targets(usage_df, rows)
    assert not any(
        operator in get_physical_plan(usage_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_edge_case_texts_and_sources_meet_targets(harsh_spark):
    sources = [None, "", "Z", "a", "é", "\uffff", "😀"]
    rows = [
        (doc_id, text, sources[doc_id % 7])
        for doc_id, text in enumerate(make_edge_case_texts())
    ] + [(-1, None, "wordless")]
    assert_meets_targets(
        queries.plan_training_mix(
            add_conflicting_columns(documents(harsh_spark, rows))
        ).usage(),
        rows,
    )


def test_blocks_are_full_and_every_prefix_approximates_target_weights(
    spark, harsh_spark, uneven_rows
):
    def collect_pieces(session, partitions):
        docs = documents(session, uneven_rows, partitions)
        return to_sorted_tuples(
            plan_mix(docs, {"a": 5, "b": 3, "c": 2}, block_words=16).pieces()
        )

    pieces = collect_pieces(spark, 2)
    blocks_by_slot = defaultdict(list)
    block_counts = Counter()
    assert pieces == collect_pieces(harsh_spark, 5)
    for slot, offset, source, _, _, _, length in pieces:
        assert offset == len(blocks_by_slot[slot])
        blocks_by_slot[slot] += [source] * length
    assert all(len(set(block)) == 1 for block in blocks_by_slot.values())
    assert sum(len(block) != 16 for block in blocks_by_slot.values()) <= 3
    for block in blocks_by_slot.values():
        block_counts[block[0]] += 1
        assert all(
            abs(block_counts[source] - share * block_counts.total()) < 5
            for source, share in zip("abc", (0.5, 0.3, 0.2))
        )
    word_positions = [
        (doc_id, epoch, start + i)
        for *_, doc_id, epoch, start, length in pieces
        for i in range(length)
    ]
    assert len(word_positions) == len(set(word_positions))


def test_exhausted_sources_shorten_mix_and_rows_are_unchanged(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d e", None),
        (2, "f", "unweighted"),
        (3, "", "x"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    mixed = plan_mix(docs, {"x": 1, None: 1}, volume=10, max_epochs=2).documents(docs)
    assert_rows_equal(mixed, add_conflicting_columns(documents(spark, rows[:3] * 2)))


def test_distinct_rows_with_duplicate_or_null_ids_are_not_merged(spark):
    rows = [
        (None, "a", "x"),
        (None, "b c", "x"),
        (None, "a", "y"),
        (1, "d e f", "x"),
        (1, "g h i j", "x"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    mix = plan_mix(docs, {"x": 1, "y": 1}, volume=2, max_epochs=2)
    assert_rows_equal(
        mix.documents(docs), add_conflicting_columns(documents(spark, rows * 2))
    )
    assert_rows_equal(
        mix.usage().select("doc_id", "source", "size", "taken"),
        [
            (None, "x", 1, 2),
            (None, "x", 2, 4),
            (None, "y", 1, 2),
            (1, "x", 3, 6),
            (1, "x", 4, 8),
        ],
    )
