"""Tests for the string kernel and toxicity classifier. The insults and their obfuscated variants are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import get_sample_data_dir
from tests.llm.corpora import (
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    generate_text,
    read_sample_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.calibration import Sigmoid, fit_sigmoid
from tillhouse.llm.string_kernel import MAX_SKIPPED, SubsequenceKernel
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.sources.readers import create_local_dataframe

INSULTS = ["nitwit", "blockhead", "dimwit", "numskull"]


def fit_model(spark, texts, labels, **options):
    labels_df = create_local_dataframe(
        spark, list(enumerate(labels)), "doc_id bigint, toxic int"
    )
    return fit_toxicity_model(
        add_conflicting_columns(documents(spark, enumerate(texts))),
        add_conflicting_columns(labels_df),
        **options,
    )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in sorted(
            score_toxicity(
                add_conflicting_columns(documents(spark, enumerate(texts))), model
            ).collect()
        )
    ]


def make_text_with_word(word, seed=0):
    return f"{generate_text(seed, 25)[:-1]} {word} {generate_text(seed + 5000, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            make_text_with_word(INSULTS[seed // 3 % 4], seed)
            if seed % 3 == 0
            else generate_text(seed, 45)
        )
        for seed in range(600)
    ]
    return fit_model(spark, texts, [int(seed % 3 == 0) for seed in range(600)])


def test_kernel_matches_brute_force_sum_over_subsequences():
    def vectorize(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
                weights[word[0], *(padded[index] for index in indices)] += 0.6**skipped
        return Counter(
            {
                key: weight / math.hypot(*weights.values())
                for key, weight in weights.items()
            }
        )

    landmarks = ["nitwit", "ééé", "a"]
    words = ["nitwit", "nixtwit", "twin", "éééé", "a", "", "banana"]
    expected = [
        [
            sum(
                weight * vectorize(landmark)[key]
                for key, weight in vectorize(word).items()
            )
            ** 2
            for landmark in landmarks
        ]
        for word in words
    ]
    actual = np.concatenate(list(SubsequenceKernel(landmarks, 0.6, 2).rows(words)))
    assert actual == pytest.approx(np.array(expected), abs=1e-5)


def test_detects_obfuscated_insults(spark, model):
    obfuscated_words = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nit-wit",
        "blockhxead",
        "dimmwit",
        "numskul",
        "nitxwit",
    ]
    scores = score_texts(
        spark, model, [make_text_with_word(word, 7000) for word in obfuscated_words]
    )
    assert [word for word, score in zip(obfuscated_words, scores) if score < 0.5] == []


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(
    harsh_spark, model
):
    *clean_scores, toxic_score = score_texts(
        harsh_spark,
        model,
        [*make_edge_case_texts(), generate_text(9000, 30_000) + " nitwit"],
    )
    assert (
        all(0 <= score < 0.5 for score in clean_scores)
        and 0.5 <= toxic_score <= 1
        and clean_scores[0] == clean_scores[1] == clean_scores[2]
    )


def test_scores_rows_with_null_or_duplicate_ids(spark, model):
    scored_rows = score_toxicity(
        documents(spark, [(None, "nitwit"), (1, "nitwit"), (1, "nitwit")]), model
    ).collect()
    assert len(scored_rows) == 3 and len({row.score for row in scored_rows}) == 1


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([0, None], False), ([1, 1], True)]
)
def test_model_is_constant_when_a_class_is_missing(spark, labels, is_toxic):
    scores = score_texts(
        spark, fit_model(spark, ["some text", "more text"], labels), ["nitwit", None]
    )
    assert scores[0] == scores[1] and (scores[0] >= 0.5) == is_toxic


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", data_dir)
    }
    held_out = queries.toxicity_scores(spark, data_dir).where("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
    # The labels are noisy: some toxic documents contain no insult, and some clean ones contain one by chance.
    true_positives = confusion_matrix[1, 1]
    false_negatives = confusion_matrix[1, 0]
    false_positives = confusion_matrix[0, 1]
    assert (
        true_positives >= 0.9 * (true_positives + false_negatives) > 50
        and false_positives <= 0.02 * confusion_matrix[0, 0]
    )


def test_calibration_recovers_sigmoid_despite_class_imbalance():
    raw_scores = np.linspace(-4, 4, 81)
    probabilities = Sigmoid(2.0, 0.0).probability(raw_scores)
    assert fit_sigmoid(
        raw_scores, 1e6 * probabilities, 3e7 * (1 - probabilities)
    ) == pytest.approx((2.0, 0.0), abs=1e-3)
