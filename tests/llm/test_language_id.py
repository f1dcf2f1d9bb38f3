"""Tests for language identification."""

import math
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    SAMPLE_DIR,
    add_conflicting_columns,
    documents,
    read_sample_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.sources.readers import create_local_dataframe

EXAMPLES = [
    ("en", "the cat"),
    ("en", "then that"),
    ("de", "die Katze"),
    (None, "skipped"),
    ("fr", None),
    ("es", "12"),
]


def fit_model(spark, examples, **options):
    return fit_language_model(
        add_conflicting_columns(
            create_local_dataframe(spark, examples, "lang string, text string")
        ),
        **options,
    )


def extract_ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ]


def test_accuracy_on_held_out_documents(spark):
    true_languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents")
    }
    held_out = queries.document_languages(spark, SAMPLE_DIR).where("held_out").collect()
    assert (
        sum(row.lang_pred == true_languages[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 200
    )


def test_posterior_matches_reference_naive_bayes(spark):
    joint_probs = {}
    for lang in ("de", "en"):
        texts = [text for label, text in EXAMPLES if label == lang]
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        likelihoods = [
            (counts[ngram] + 5) / (counts.total() + 5 * 2**18)
            for ngram in extract_ngrams("at e")
        ]
        joint_probs[lang] = len(texts) * math.prod(likelihoods)
    predictions = identify_languages(
        documents(spark, [(1, "AT, 7 e!")]),
        fit_model(spark, EXAMPLES, max_gram=3, smoothing=5),
    )
    assert tuple(predictions.first()) == (
        1,
        "en",
        pytest.approx(joint_probs["en"] / sum(joint_probs.values()), rel=1e-4),
    )


def test_classifies_edge_case_texts_with_size_capped_model(harsh_spark):
    model = fit_model(harsh_spark, EXAMPLES, max_cells=5000)
    assert model.languages == ["de", "en"] and model.log_likelihoods.size <= 5000
    rows = [
        (None, None),
        (1, ""),
        (2, "12 !? 😀 \u0301"),
        (3, "the"),
        (3, "the"),
        (4, "the " * 500 + "Katze " * 90_000),
    ]
    predictions = identify_languages(
        add_conflicting_columns(documents(harsh_spark, rows)), model
    )
    assert_rows_equal(
        predictions.selectExpr("doc_id", "lang_pred", "round(score)"),
        [
            (None, "und", 0.0),
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "en", 1.0),
            (3, "en", 1.0),
            (4, "de", 1.0),
        ],
    )


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs = documents(spark, [(1, "same")])
    assert_rows_equal(
        identify_languages(docs, fit_model(spark, [("b", "same"), ("a", "same")])),
        [(1, "a", 0.5)],
    )
    assert_rows_equal(identify_languages(docs, fit_model(spark, [])), [(1, "und", 0.0)])
