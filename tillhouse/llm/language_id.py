"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts the n-grams in its labelled texts, and Spark aggregates the partial counts. The log-probability matrix
has a fixed number of buckets and is broadcast. Scoring multiplies it by a batch of texts, represented as a sparse
matrix of bucket indices. Letters are lowercased, and each run of other characters is collapsed to a single space.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.llm.batches import (
    SPACE_BYTE,
    to_code_points,
    lengths_to_offsets,
    to_python_strings,
    slices,
)
from tillhouse.llm.corpus import select_text_columns
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"
MAX_CELLS = 1 << 24

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LANGUAGES_PER_FLUSH = 32


class LanguageModel(NamedTuple):
    """Naive Bayes parameters: a log prior per language and a log-likelihood per language and hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_gram: int


def fit_language_model(
    examples: DataFrame,
    *,
    max_gram: int = 4,
    bucket_bits: int = 18,
    smoothing: float = 0.1,
    max_cells: int = MAX_CELLS,
) -> LanguageModel:
    """Fit a model on the character n-grams of length 1 to ``max_gram`` in the full ``text`` of each example.

    Rows with a null ``lang`` or no letters are skipped; duplicate rows are all counted. With many languages, adjacent
    buckets are merged until the matrix has at most ``max_cells`` cells, which bounds the data collected and broadcast.
    """

    def count_ngrams(batches):
        counts_by_lang = {}
        for batch in slices(batches):
            langs = batch["lang"].dictionary_encode()
            for lang_index, lang in enumerate(langs.dictionary.to_pylist()):
                letters, offsets, has_letter = _normalise_letters(
                    batch["text"].filter(langs.indices.to_numpy() == lang_index)
                )
                # Two extra cells follow the buckets: a sentinel for positions with no n-gram, then the document count.
                counts = counts_by_lang.setdefault(
                    lang, np.zeros((1 << bucket_bits) + 2, np.int64)
                )
                counts[-1] += has_letter.sum()
                for buckets in _hash_ngrams_to_buckets(
                    letters, offsets, has_letter, max_gram, bucket_bits
                ):
                    np.add.at(counts, buckets, 1)
                if len(counts_by_lang) >= _LANGUAGES_PER_FLUSH:
                    yield from _flush_counts(counts_by_lang)
        yield from _flush_counts(counts_by_lang)

    labelled = examples.selectExpr(
        "CAST(lang AS string) AS lang", "CAST(text AS string) AS text"
    ).dropna()
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket bigint, times bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(*named(times="sum(times)"))
    )
    doc_counts = dict(
        sorted(
            counts.where("bucket < 0")
            .select("lang", "times")
            .limit(max_cells // 2 + 1)
            .collect()
        )
    )
    bits = min(bucket_bits, (max_cells // max(len(doc_counts), 1)).bit_length() - 1)
    if bits < 1:
        raise ValueError("max_cells must allow two buckets for each language")
    merged = counts.where("bucket >= 0").groupBy(
        "lang", *named(bucket=f"shiftright(bucket, {bucket_bits - bits})")
    )
    bucket_counts = merged.agg(*named(times="sum(times)")).toArrow()
    matrix = np.full((len(doc_counts), 1 << bits), float(smoothing))
    row_indices = pc.index_in(
        bucket_counts["lang"], pa.array(list(doc_counts), pa.string())
    ).to_numpy()
    matrix[row_indices, bucket_counts["bucket"].to_numpy()] += bucket_counts[
        "times"
    ].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    log_likelihoods = np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        list(doc_counts),
        np.log(priors / max(priors.sum(), 1)),
        log_likelihoods,
        max_gram,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and posterior probability (``score``).

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    go to the language that sorts first. Rows are scored independently on their full text, regardless of id or length.
    Other columns are ignored regardless of their names, and empty input produces empty output.
    """
    bits = model.log_likelihoods.shape[1].bit_length() - 1
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(
        np.pad(model.log_likelihoods, ((0, 0), (0, 1)))
    )
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    max_gram = model.max_gram

    def predict(batches):
        for batch in slices(batches, 1 << 18):
            letters, offsets, has_letter = _normalise_letters(batch["text"])
            log_joint = np.repeat(log_priors[:, None], len(batch), axis=1)
            for buckets in _hash_ngrams_to_buckets(
                letters, offsets, has_letter, max_gram, bits
            ):
                for lang_scores, log_likelihoods in zip(
                    log_joint, broadcast_matrix.value
                ):
                    lang_scores += np.add.reduceat(
                        log_likelihoods.take(buckets), offsets[:-1], dtype=np.float64
                    )
            predictions = np.full(len(batch), len(labels) - 1)
            scores = np.zeros(len(batch))
            if len(log_joint):
                predictions[has_letter] = log_joint.argmax(axis=0)[has_letter]
                scores[has_letter] = (
                    1
                    / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[has_letter]
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(labels).take(predictions),
                    "score": scores,
                }
            )

    return select_text_columns(docs).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def _flush_counts(counts_by_lang: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Drain a task's accumulated counts into record batches. Bucket -1 holds the document count."""
    while counts_by_lang:
        lang, counts = counts_by_lang.popitem()
        if counts[-1]:
            buckets = np.append(np.flatnonzero(counts[:-2]), -1)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "bucket": buckets,
                    "times": counts[buckets],
                }
            )


def _normalise_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated normalised code points, per-text offsets, and a mask of texts that contain a letter."""
    code_points, offsets = to_code_points(to_python_strings(texts))
    distinct_points = np.flatnonzero(np.bincount(code_points))
    fold_table = np.full(distinct_points[-1] + 1, SPACE_BYTE, np.uint32)
    is_letter = np.zeros(distinct_points[-1] + 1, bool)
    for code_point in distinct_points.tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            fold_table[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                chr(code_point).isalpha(),
            )
    letters = fold_table.take(code_points)
    is_extra_space = (letters == SPACE_BYTE) & (np.roll(letters, 1) == SPACE_BYTE)
    is_extra_space[offsets[:-1]] = False
    lengths = np.diff(
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    )
    return (
        letters[~is_extra_space],
        lengths_to_offsets(lengths),
        np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1]),
    )


def _hash_ngrams_to_buckets(
    letters: np.ndarray,
    offsets: np.ndarray,
    has_letter: np.ndarray,
    max_gram: int,
    bits: int,
) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the bucket of the n-gram ending at each position, or ``2 ** bits`` if none does."""
    hashes = np.ones(len(letters), np.uint32)
    is_invalid = np.repeat(~has_letter, np.diff(offsets))
    for length in range(max_gram):
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + letters) * _HASH_MULTIPLIER
        buckets = (hashes >> (32 - bits)).astype(np.intp)
        buckets[is_invalid] = 1 << bits
        yield buckets
        is_invalid[np.minimum(offsets[:-1] + length, offsets[1:] - 1)] = True
