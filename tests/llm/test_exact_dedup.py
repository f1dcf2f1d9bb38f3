"""Tests for exact deduplication."""

from hashlib import sha256

import pytest

from tests.helpers import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import (
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    generate_text,
)
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillhouse.llm.skew import BITMAP_FILTER_BITS


def test_documents_are_resolved_at_earliest_comparison_stage(spark):
    prefix = "s" * 200
    rows = [
        (1, "short"),
        (2, "x" + prefix),
        (3, prefix + "a"),
        (4, prefix + "b"),
        (5, prefix + "b"),
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows)),
        [
            (1, 1, 1, True, "length"),
            (2, 2, 1, True, "prefix"),
            (3, 3, 1, True, "content"),
            (4, 5, 2, False, "content"),
            (5, 5, 2, True, "content"),
        ],
    )


@pytest.mark.parametrize("sieve_bits", [1, BITMAP_FILTER_BITS])
def test_groups_edge_cases_and_skewed_duplicates_regardless_of_bitmap_filter_size(
    harsh_spark, sieve_bits
):
    rows = list(
        enumerate(
            [
                *make_edge_case_texts(),
                *[generate_text(1, 30)] * 200,
                *(generate_text(seed, 5) for seed in range(200)),
            ]
        )
    )
    groups = {
        doc_id: [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        for doc_id, text in rows
    }
    actual = find_exact_duplicates(
        add_conflicting_columns(documents(harsh_spark, rows)), sieve_bits=sieve_bits
    ).drop("settled_by")
    assert_rows_equal(
        actual,
        [
            (doc_id, max(group), len(group), doc_id == max(group))
            for doc_id, group in groups.items()
        ],
    )


def test_identical_rows_are_duplicates_and_null_id_ranks_lowest(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "bb"), (2, None), (3, "")]
    )
    assert_rows_equal(
        find_exact_duplicates(docs).drop("settled_by"),
        [
            (1, 1, 3, True),
            (1, 1, 3, True),
            (None, 1, 3, False),
            (None, None, 1, True),
            (2, 3, 2, False),
            (3, 3, 2, True),
        ],
    )
    assert_rows_equal(
        drop_exact_duplicates(add_conflicting_columns(docs)),
        add_conflicting_columns(documents(spark, [(1, "a"), (None, "bb"), (3, "")])),
    )


def test_sha256_is_computed_per_row_with_duplicate_or_null_ids(spark):
    rows = [(None, "a"), (None, "bb"), (1, "ccc"), (1, "éé"), (2, "éé"), (3, None)]
    actual = find_exact_duplicates(
        add_conflicting_columns(documents(spark, rows)), with_sha256=True
    ).select("doc_id", "text_sha256")
    assert_rows_equal(
        actual,
        [(doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in rows],
    )


def test_deduplicates_on_normalized_text_and_preserves_original(spark):
    docs = documents(spark, [(1, "Tea"), (2, " TEA "), (3, "teas")])
    deduplicated = drop_exact_duplicates(docs, normalised="lower(trim(text))")
    assert to_sorted_tuples(deduplicated.select("doc_id", "text")) == [
        (2, " TEA "),
        (3, "teas"),
    ]
