"""Toxicity classification using an SVM with a subsequence string kernel and the Nyström approximation.

The kernel between two sentences is the sum of the subsequence kernel over their pairs of distinct words, so an insult
still matches when characters are inserted or deleted. Non-letters within a word are ignored, and words spelled out as
single letters are merged. The Nyström method projects sentences onto a few hundred landmark words, where the SVM is
linear. A sentence's margin is then a sum over its words, so each task evaluates the kernel once per distinct word.

Training uses multiple-instance learning (Andrews et al., NeurIPS 2002), as a labelled text may have many sentences.
All sentences of a clean text are negatives. In a toxic text, the positives are the sentences containing a word that is
far more frequent in toxic texts, plus the highest-scoring sentence, which is reselected on each pass. A document's
score is the maximum over its sentences.
"""

import random
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions.columns import named
from tillhouse.llm.batches import (
    BoundedCache,
    lengths_to_offsets,
    to_python_strings,
    concat_ranges,
    find_run_starts,
    slices,
    split_words,
    buffers_to_strings,
)
from tillhouse.llm.calibration import Sigmoid, fit_sigmoid
from tillhouse.llm.corpus import select_text_columns
from tillhouse.llm.string_kernel import SubsequenceKernel
from tillhouse.sources.scratch import materialize

# Text without punctuation is split into sentences of this many words.
SENTENCE_WORDS = 24

_MIN_SPELLED_LETTERS = 4
_NUM_PASSES = 4
_SENTENCES_PER_PASS = 2000
# Assumed ratio of an insult's frequency in toxic texts to its frequency in clean texts.
_INSULT_ODDS = 30
_MIN_EVIDENT_LLR = 6.0
# Calibration assumes this many texts with only an obfuscated insult per overtly toxic text.
_DISGUISED_SHARE = 0.25
# Training stores the word-landmark kernel matrix in 16-bit fixed point, where this value represents 1.
_FIXED_POINT_SCALE = 1 << 15


class ToxicityModel(NamedTuple):
    """A sentence's margin is ``bias`` plus the kernel between its words and the ``landmarks``, times ``weights``."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    decay: float
    power: int
    calibration: Sigmoid = Sigmoid()


class _SentenceBatch(NamedTuple):
    """Sentences as sets of ``vocabulary`` indices, with start offsets in ``bounds`` and text indices in ``owners``."""

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            word_scores.take(self.words), self.bounds[:-1], dtype=np.float64
        )

    def worst(self, sentence_scores: np.ndarray, num_texts: int) -> np.ndarray:
        run_starts = find_run_starts(self.owners)
        max_scores = np.zeros(num_texts)
        max_scores[self.owners[run_starts]] = np.maximum.reduceat(
            sentence_scores, run_starts
        )
        return max_scores

    def worst_word(self, sentence_index: int, word_scores: np.ndarray) -> int:
        word_ids = self.words[
            self.bounds[sentence_index] : self.bounds[sentence_index + 1]
        ]
        return word_ids[word_scores[word_ids].argmax()]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 4000,
    bytes_per_class: int = 8 << 20,
    landmarks: int = 320,
    decay: float = 0.6,
    power: int = 2,
    cost: float = 1.0,
) -> ToxicityModel:
    """Fit the SVM on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Whole texts are sampled by a hash of the id, up to ``rows_per_class`` rows and ``bytes_per_class`` bytes per class.
    ``decay`` is the factor per skipped character, ``power`` sharpens the kernel, and ``cost`` trades off training
    error against margin width. An id with both labels is treated as toxic. If either class has no text, the model is
    constant: it predicts toxic if it saw only toxic text, and clean otherwise.
    """
    sample = _sample_training_data(docs, labels, rows_per_class, bytes_per_class)
    sentences = _split_sentences(sample["text"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy() == 1
    in_toxic_text = is_toxic[sentences.owners]
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(
            [],
            np.zeros(0, np.float32),
            1.0 if in_toxic_text.any() else -1.0,
            decay,
            power,
        )
    vocabulary = to_python_strings(sentences.vocabulary)
    word_llr = _compute_word_llr(sentences, in_toxic_text)
    landmark_words = _select_landmarks(vocabulary, word_llr, landmarks, decay, power)
    kernel = SubsequenceKernel(landmark_words, decay, power)
    weights, bias, sentence_scores, augmented_scores = _train_kernel_svm(
        sentences, in_toxic_text, word_llr, landmark_words, kernel, cost
    )
    margins = bias + np.append(
        sentences.worst(sentence_scores, len(sample)), augmented_scores
    )
    positive_weights = np.append(
        is_toxic,
        np.full(
            len(augmented_scores),
            _DISGUISED_SHARE * is_toxic.sum() / len(augmented_scores),
        ),
    )
    calibration = fit_sigmoid(margins, positive_weights, positive_weights == 0)
    return ToxicityModel(landmark_words, weights, bias, decay, power, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, the maximum sentence ``margin`` over its full text, and a ``score`` from 0 to 1.

    Null text, or text without letters, scores as an empty sentence. Rows are scored independently of each other and of
    their ids, so equal texts get equal scores. Other columns are ignored regardless of name, and empty input returns
    no rows.
    """

    def score_batches(batches):
        kernel = SubsequenceKernel(model.landmarks, model.decay, model.power)
        word_score_cache = BoundedCache(
            lambda words: pa.array(
                np.concatenate(
                    [
                        (rows * model.weights).sum(axis=1)
                        for rows in kernel.rows(to_python_strings(words))
                    ]
                ),
            )
        )
        for batch in slices(batches, 4 << 20):
            sentences = _split_sentences(batch["text"])
            sentence_scores = sentences.sums(
                word_score_cache(sentences.vocabulary).to_numpy()
            )
            margins = model.bias + sentences.worst(sentence_scores, len(batch))
            scores = model.calibration.probability(margins)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "margin": margins, "score": scores}
            )

    return select_text_columns(docs).mapInArrow(
        score_batches, "doc_id bigint, margin double, score double"
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(toxic="max(toxic)"))
    )
    hashed = doc_labels.selectExpr("*", "xxhash64(doc_id) AS draw")
    clean, toxic = (
        hashed.where(f"toxic = {label}").orderBy("draw", "doc_id").limit(max_rows)
        for label in (0, 1)
    )
    candidates = (
        select_text_columns(docs)
        .join(broadcast(clean.union(toxic)), "doc_id")
        .where(f"octet_length(text) <= {max_bytes}")
    )
    candidates = materialize(
        candidates.dropDuplicates(["doc_id"]).selectExpr(
            "*", "octet_length(text) AS size"
        )
    )
    running_total_sql = "sum(size) OVER (PARTITION BY toxic ORDER BY draw, doc_id)"
    within_budget = candidates.selectExpr(
        "doc_id", f"{running_total_sql} AS so_far"
    ).where(f"so_far <= {max_bytes}")
    return (
        candidates.join(broadcast(within_budget), "doc_id")
        .select("doc_id", "toxic", "text")
        .toArrow()
        .sort_by("doc_id")
    )


def _split_sentences(texts: pa.Array) -> _SentenceBatch:
    words = split_words(pc.replace_substring(texts, "\n", ". "))
    raw_encoded = buffers_to_strings(words.data, words.bounds).dictionary_encode()
    raw_words = pa.array(to_python_strings(raw_encoded.dictionary), pa.string())
    word_ids = raw_encoded.indices.to_numpy()
    normalized = pc.replace_substring_regex(pc.utf8_lower(raw_words), r"[^\pL\pM]+", "")
    is_start = np.zeros(len(word_ids) + 1, bool)
    is_start[1:] = pc.match_substring_regex(raw_words, r"[.!?。] $").to_numpy(
        zero_copy_only=False
    )[word_ids]
    is_start[words.firsts] = True
    starts = np.flatnonzero(is_start)
    chunk_counts = -(-np.diff(starts) // SENTENCE_WORDS)
    starts = np.repeat(starts[:-1], chunk_counts) + SENTENCE_WORDS * concat_ranges(
        0, chunk_counts
    )
    normalized, word_ids = _merge_spelled_out_words(normalized, word_ids, words.firsts)
    encoded = normalized.dictionary_encode()
    sentence_keys = np.repeat(
        np.arange(len(starts)) << 32, np.diff(starts, append=len(word_ids))
    )
    pairs = np.sort(sentence_keys | encoded.indices.to_numpy()[word_ids])
    pairs = pairs[find_run_starts(pairs)]
    offsets = np.append(find_run_starts(pairs >> 32), len(pairs))
    text_indices = np.searchsorted(words.firsts, starts, "right") - 1
    return _SentenceBatch(
        encoded.dictionary, pairs.astype(np.int32), offsets, text_indices
    )


def _merge_spelled_out_words(
    words: pa.Array, word_ids: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """For each long enough run of single letters within a text, replace the first letter with the word they spell."""
    letter_positions = np.flatnonzero((pc.utf8_length(words).to_numpy() == 1)[word_ids])
    run_starts = find_run_starts(
        letter_positions
        - np.arange(len(letter_positions))
        + np.searchsorted(text_offsets, letter_positions, "right")
    )
    lengths = np.diff(run_starts, append=len(letter_positions))
    starts = letter_positions[run_starts[lengths >= _MIN_SPELLED_LETTERS]]
    lengths = lengths[lengths >= _MIN_SPELLED_LETTERS]
    letters = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths),
        words.take(word_ids[concat_ranges(starts, lengths)]),
    )
    word_ids = word_ids.copy()
    word_ids[starts] = len(words) + np.arange(len(starts))
    return pa.concat_arrays([words, pc.binary_join(letters, "")]), word_ids


def _compute_word_llr(
    sentences: _SentenceBatch, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Compute each word's log-likelihood ratio of being overrepresented in toxic texts versus class-independent.

    A word is counted once per distinct preceding word, so duplicate texts do not inflate the counts.
    """
    vocab_size = len(sentences.vocabulary)
    word_ids = sentences.words.astype(np.int64)
    pairs = word_ids * vocab_size + np.roll(word_ids, 1)
    is_toxic = np.repeat(in_toxic_text, np.diff(sentences.bounds))
    pairs_by_class = (np.sort(pairs[mask]) for mask in (is_toxic, ~is_toxic))
    toxic_counts, clean_counts = (
        np.bincount(keys[find_run_starts(keys)] // vocab_size, minlength=vocab_size)
        for keys in pairs_by_class
    )
    toxic_share = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    return toxic_counts * np.log(_INSULT_ODDS) - (
        toxic_counts + clean_counts
    ) * np.log1p((_INSULT_ODDS - 1) * toxic_share)


def _select_landmarks(
    vocabulary: list[str],
    word_llr: np.ndarray,
    num_landmarks: int,
    decay: float,
    power: int,
) -> list[str]:
    """Select the words with the highest LLR, reserving a quarter of the landmarks for the most similar clean words."""
    has_letters = np.array([bool(word) for word in vocabulary])
    ranked = np.argsort(-word_llr, kind="stable")
    ranked = ranked[(has_letters & (word_llr > 0))[ranked]][
        : num_landmarks - num_landmarks // 4
    ]
    toxic_words = [vocabulary[word_id] for word_id in ranked]
    clean_words = [
        vocabulary[word_id] for word_id in np.flatnonzero(has_letters & (word_llr <= 0))
    ]
    kernel = SubsequenceKernel(toxic_words, decay, power)
    similarity = np.concatenate(
        [rows @ word_llr[ranked] for rows in kernel.rows(clean_words)]
    )
    return toxic_words + [
        clean_words[index]
        for index in np.argsort(-similarity, kind="stable")[: num_landmarks // 4]
    ]


def _train_kernel_svm(
    sentences: _SentenceBatch,
    in_toxic_text: np.ndarray,
    word_llr: np.ndarray,
    landmarks: list[str],
    kernel: SubsequenceKernel,
    cost: float,
) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Return the landmark weights, the bias, and the margins (excluding bias) of the sentences and augmented examples.

    Each pass adds the highest-scoring clean sentences to the training set (hard negative mining). Each positive is
    also augmented by inserting a letter into its highest-scoring word, to make the model robust to such obfuscation.
    """
    vocabulary = to_python_strings(sentences.vocabulary)
    similarities = np.empty((len(vocabulary), len(landmarks)), np.uint16)
    row_offset = 0
    for rows in kernel.rows(vocabulary):
        similarities[row_offset : row_offset + len(rows)] = np.rint(
            rows * _FIXED_POINT_SCALE
        )
        row_offset += len(rows)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.concatenate(list(kernel.rows(landmarks)), dtype=np.float64)
    )
    projection = (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)
    toxic = np.flatnonzero(in_toxic_text)
    clean = np.flatnonzero(~in_toxic_text)
    word_scores, scores = word_llr, np.maximum.reduceat(
        word_llr[sentences.words], sentences.bounds[:-1]
    )
    negatives, confident_positives = (
        indices[:: len(indices) // _SENTENCES_PER_PASS + 1]
        for indices in (clean, toxic[scores[toxic] > _MIN_EVIDENT_LLR])
    )
    solution = np.zeros(projection.shape[1] + 1)
    for _ in range(_NUM_PASSES):
        ranked_by_text = toxic[np.lexsort((-scores[toxic], sentences.owners[toxic]))]
        negatives = np.union1d(
            negatives,
            clean[np.argsort(-scores[clean], kind="stable")[:_SENTENCES_PER_PASS]],
        )
        positives = ranked_by_text[find_run_starts(sentences.owners[ranked_by_text])]
        # Drop toxic texts with no high-scoring sentence, as they are likely to be mislabelled.
        positives = positives[
            scores[positives]
            >= min(np.median(scores[positives]) / 3, scores[positives].max())
        ]
        positives = np.union1d(positives, confident_positives)
        top_word_ids = [
            sentences.worst_word(sentence_index, word_scores)
            for sentence_index in positives
        ]
        positive_kernels = _compute_sentence_kernels(sentences, positives, similarities)
        typo_kernels = np.concatenate(
            list(
                kernel.rows(
                    _add_typos([vocabulary[word_id] for word_id in top_word_ids])
                )
            )
        )
        augmented_kernels = (
            positive_kernels
            - similarities[top_word_ids] / np.float32(_FIXED_POINT_SCALE)
            + typo_kernels
        )
        # Pad the negatives with empty sentences so that text resembling no landmark is classified as clean.
        negative_kernels = np.pad(
            _compute_sentence_kernels(sentences, negatives, similarities),
            ((0, len(negatives) // 4 + 1), (0, 0)),
        )
        targets = np.repeat([-1.0, 1.0], [len(negative_kernels), 2 * len(positives)])
        solution = _fit_linear_svm(
            np.concatenate([negative_kernels, positive_kernels, augmented_kernels])
            @ projection,
            targets,
            cost,
            solution,
        )
        weights = (projection @ solution[:-1]).astype(np.float32)
        word_scores = (
            np.concatenate(
                [rows @ weights for rows in np.array_split(similarities, 256)]
            )
            / _FIXED_POINT_SCALE
        )
        scores = sentences.sums(word_scores)
    return weights, float(solution[-1]), scores, augmented_kernels @ weights


def _add_typos(words: list[str]) -> list[str]:
    rng = random.Random(0)
    positions = [rng.randint(1, max(len(word) - 1, 1)) for word in words]
    return [
        word[:position] + rng.choice(string.ascii_lowercase) + word[position:]
        for word, position in zip(words, positions)
    ]


def _compute_sentence_kernels(
    sentences: _SentenceBatch, indices: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Compute the kernel between the sentences at ``indices`` and the landmarks."""
    starts = sentences.bounds[indices]
    lengths = np.diff(sentences.bounds)[indices]
    sums = np.zeros((len(indices), similarities.shape[1]), np.float32)
    for position in range(lengths.max()):
        sums[lengths > position] += similarities[
            sentences.words[starts[lengths > position] + position]
        ]
    return sums / _FIXED_POINT_SCALE


def _fit_linear_svm(
    features: np.ndarray, targets: np.ndarray, cost: float, initial_solution: np.ndarray
) -> np.ndarray:
    """Return the weights and bias that minimise the squared hinge loss, using Newton's method (Chapelle, 2007)."""
    inputs = np.column_stack([features, np.ones(len(features))]) * targets[:, None]
    solution = initial_solution
    step_sizes = 0.5 ** np.arange(8)[:, None]
    for _ in range(40):
        slack = 1 - inputs @ solution
        support = inputs[slack > 0]
        step = (
            np.linalg.solve(
                support.T @ support + np.eye(len(initial_solution)) / cost,
                support.sum(axis=0),
            )
            - solution
        )
        if np.abs(step).max() < 1e-4:
            break
        errors = np.maximum(slack - step_sizes * (inputs @ step), 0)
        candidates = solution + step_sizes * step
        solution = candidates[
            np.argmin(
                np.square(candidates).sum(axis=1) + cost * np.square(errors).sum(axis=1)
            )
        ]
    return solution
