"""Tests for quality rule evaluation and filtering policies."""

import random
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, get_physical_plan, to_sorted_tuples
from tests.llm.corpora import (
    SAMPLE_DIR,
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tillhouse.llm import quality, queries
from tillhouse.sources.readers import create_local_dataframe

CLEAN_TEXT = generate_text(1, 120)


def compute_reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_lines(template, count=10):
    return "\n".join(
        template.format(generate_text(seed, 9)[:-1]) for seed in range(count)
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = [
        *make_edge_case_texts(),
        *("".join(rng.choices("ab#  \n", k=rng.randrange(80))) for _ in range(300)),
    ]
    rule_results = quality.evaluate_rules(
        add_conflicting_columns(documents(spark, enumerate(texts)))
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows_equal(
        rule_results.select(*columns),
        [
            (doc_id, *compute_reference_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_rule_flags_its_violation_and_passes_clean_text(spark):
    # Synthetic texts, each designed to fail the named rule.
    failing_texts = {
        "too_few_words": generate_text(1, 49),
        "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "odd_word_length": CLEAN_TEXT.replace(" ", "", 80),
        "many_symbols": CLEAN_TEXT.replace(" ", " | ", 20),
        "mostly_capitals": CLEAN_TEXT.upper(),
        "few_letters": CLEAN_TEXT.replace(" ", "123456 "),
        "repeated_lines": CLEAN_TEXT + "\nSame." * 3,
        "repeated_line_text": f"{CLEAN_TEXT}\n{generate_text(2, 50)}\n{generate_text(2, 50)}",
        "bullet_list": generate_lines("- {}."),
        "cut_off_lines": generate_lines("{}... "),
        "unfinished_lines": generate_lines("{}"),
    }
    texts = [*(failing_texts[rule.name] for rule in quality.RULES), CLEAN_TEXT]
    failed_bits = dict(
        to_sorted_tuples(
            quality.evaluate_rules(documents(spark, enumerate(texts))).select(
                "doc_id", "failed_bits"
            )
        )
    )
    assert [
        failed_bits[doc_id] >> rule.bit & 1 for doc_id, rule in enumerate(quality.RULES)
    ] == [1] * len(quality.RULES)
    assert failed_bits[len(quality.RULES)] == 0


def test_policies_and_ablations_use_failure_bitmask_without_text(spark):
    hard_mask = 1 << 3
    soft_mask = 1 << 6
    other_soft_mask = 1 << 7
    rows = [
        (0, 0, 1),
        (1, hard_mask, 10),
        (2, hard_mask | soft_mask, 100),
        (3, soft_mask, 1000),
        (4, soft_mask | other_soft_mask, 10_000),
    ]
    rule_results = create_local_dataframe(
        spark, rows, "doc_id bigint, failed_bits bigint, n_words bigint"
    )
    reevaluated = quality.apply_policy(
        quality.apply_policy(rule_results, quality.BASE_POLICY), quality.STANDARD_POLICY
    )
    assert to_sorted_tuples(reevaluated.where("kept").select("doc_id", "policy")) == [
        (0, "standard-1"),
        (3, "standard-1"),
    ]
    assert_rows_equal(
        quality.compute_rule_ablations(rule_results),
        [
            ("many_symbols", 2, 2, 110, []),
            ("repeated_lines", 3, 1, 10_000, []),
            ("repeated_line_text", 1, 1, 10_000, ["repeated_lines"]),
        ],
    )
    assert_rows_equal(
        quality.compare_policies(
            rule_results, quality.STANDARD_POLICY, quality.STRICT_POLICY
        ),
        [
            (True, True, 1, 1),
            (True, False, 1, 1000),
            (False, False, 3, 10_110),
        ],
    )


def test_filter_preserves_valid_rows_with_duplicate_or_null_ids(spark):
    valid_rows = [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, generate_text(2, 30_000))]
    filtered = quality.drop_rejected(
        add_conflicting_columns(
            documents(spark, [*valid_rows, (2, None), (3, ""), (4, CLEAN_TEXT.upper())])
        )
    )
    assert_rows_equal(filtered, add_conflicting_columns(documents(spark, valid_rows)))


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark):
    plan = get_physical_plan(
        quality.drop_rejected(spark.read.parquet(f"{SAMPLE_DIR}/documents.parquet"))
    )
    assert plan.count("regexp_extract_all") == 1 and not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow")
    )


def test_filter_decisions_match_quality_labels(spark):
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, SAMPLE_DIR).collect()
    }
    labeled_results = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in read_sample_rows("labels")
    ]
    assert all(
        row.kept for is_good, row in labeled_results if is_good and not row.base_failed
    )
    assert sum(
        row.kept for is_good, row in labeled_results if not is_good
    ) <= 0.05 * sum(not is_good for is_good, _ in labeled_results)


def test_duplicate_rule_bit_raises_value_error(spark):
    with pytest.raises(ValueError):
        quality.evaluate_rules(
            documents(spark, []),
            [*quality.RULES, quality.QualityRule(0, "again", "true")],
        )
