"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    SAMPLE_DIR,
    add_conflicting_columns,
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tillhouse.llm import queries
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.stars import find_connected_components
from tillhouse.sources.readers import create_local_dataframe


def shingles(text, shingle_size):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    ids_by_size = sorted(
        filter(shingle_sets.get, shingle_sets),
        key=lambda doc_id: len(shingle_sets[doc_id]),
    )
    components = compute_reference_components(
        shingle_sets,
        (
            (left, right)
            for left, right in combinations(ids_by_size, 2)
            if 5 * len(shingle_sets[left]) >= 4 * len(shingle_sets[right])
            and 9 * len(shingle_sets[left] & shingle_sets[right])
            >= 4 * (len(shingle_sets[left]) + len(shingle_sets[right]))
        ),
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def test_sample_components_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    assert_rows_equal(
        queries.near_copies(spark, SAMPLE_DIR), brute_force_near_duplicates(rows, 4)
    )


def test_large_buckets_split_into_blocks_match_brute_force(harsh_spark):
    base_text = generate_text(1, 100)
    shared_passage = generate_text(2, 80)
    edit_chain = [generate_text(3, 100)]
    for step in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    overlapping_texts = [
        f"{shared_passage} {generate_text(100 + seed, 8 + seed % 25)}"
        for seed in range(60)
    ]
    texts = [
        *make_edge_case_texts(),
        *edit_chain,
        *overlapping_texts,
        *(text + " more" for text in overlapping_texts[::7]),
        *[generate_text(4, 40)] * 50,
        *(replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(150)),
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    actual = find_near_duplicates(
        add_conflicting_columns(documents(harsh_spark, rows)),
        MinHash(shingle_words=4),
        block_docs=8,
    )
    assert_rows_equal(actual, brute_force_near_duplicates(rows, 4))


def test_threshold_is_inclusive_and_rows_without_words_or_id_are_kept(spark):
    eight_words, nine_words, ten_words = (
        " ".join("abcdefghij"[:count]) for count in (8, 9, 10)
    )
    expected_rows = [
        (1, eight_words),
        (1, eight_words),
        (None, nine_words),
        (3, None),
        (4, ""),
        (5, f"x {eight_words} y"),
        (6, "É"),
        (7, "é"),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(
            documents(spark, [*expected_rows, (2, nine_words.upper()), (8, ten_words)])
        )
    )
    assert_rows_equal(
        deduplicated, add_conflicting_columns(documents(spark, expected_rows))
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash, errors = MinHash(), []
    for seed in range(200):
        pair = [
            generate_text(seed, 100),
            replace_random_words(generate_text(seed, 100), seed, 2),
        ]
        left, right = (shingles(text, 5) for text in pair)
        signatures = minhash.signatures(*minhash.shingle_sets(pa.array(pair)))
        errors.append(
            np.mean(signatures[0] == signatures[1])
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


def test_connected_components_handle_chains_hubs_and_dirty_edges(spark):
    nodes = random.Random(5).sample(range(-100, 100), 200)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((max(nodes[60:]), node) for node in nodes[60:150]),
    ]
    dirty_edges_df = create_local_dataframe(
        spark, [*edges, *edges[:5], (None, 1), (500, 500)], "a bigint, b bigint"
    )
    expected = [
        (node, root)
        for node, root in compute_reference_components(nodes, edges).items()
        if node != root
    ]
    assert_rows_equal(find_connected_components(dirty_edges_df), expected)
