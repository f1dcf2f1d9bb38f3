"""Tests for substring deduplication against a brute-force sliding-window implementation."""

import random
from itertools import groupby

import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    add_conflicting_columns,
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    split_on_whitespace,
)
from tillhouse.llm.substring_dedup import BUCKET_BYTES, remove_repeated_passages


def brute_force_substring_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_on_whitespace(text), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        removed_spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, len(words), len(removed), deduped_text, [
            {"start": span[0], "end": span[-1] + 1} for span in removed_spans
        ]


@pytest.mark.parametrize(
    "window, bucket_bytes",
    [(20, BUCKET_BYTES), (20, 2000), (6, 2000), (1, BUCKET_BYTES)],
)
def test_removes_only_later_duplicate_windows_regardless_of_bucket_size(
    harsh_spark, window, bucket_bytes
):
    rng = random.Random(4)
    passage = generate_text(1, 55)
    texts = [
        *make_edge_case_texts(),
        *[generate_text(2, 60)] * 40,
        *(replace_random_words(generate_text(3, 90), seed, 2) for seed in range(20)),
        *(
            f"{generate_text(10 + seed, seed % 30)}\n{passage} {generate_text(200 + seed, 15)}"
            for seed in range(100)
        ),
        *(" ".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)),
        generate_text(4, 19),
        generate_text(4, 19),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-30))
    docs_df = add_conflicting_columns(documents(harsh_spark, rows))
    assert_rows_equal(
        remove_repeated_passages(
            docs_df, window_words=window, bucket_bytes=bucket_bytes
        ),
        brute_force_substring_dedup(rows, window),
    )


def test_null_or_equal_ids_do_not_count_as_earlier_occurrences(spark):
    rows = [
        (None, "a b  c"),
        (5, "a b c"),
        (5, "a b c"),
        (6, "a b c d"),
        (6, "a b c d"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window_words=3)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(None, "a b c"), (5, "a b c"), (5, "a b c"), (6, "d"), (6, "d")],
    )
