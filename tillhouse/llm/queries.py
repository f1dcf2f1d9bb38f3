"""Queries that apply each operator to a full corpus table with the standard corpus preparation settings."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import quality
from tillhouse.llm.corpus import set_default_arrow_batch_size, read_table
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.mixing import MixPlan, plan_mix
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.packing import pack_sequences, explode_pieces
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.tokenizing import read_tokenizer
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.sources.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"

# Weights cycle through 3, 1, 2 over the sources sorted by name, nulls last.
SOURCE_WEIGHTS = (
    "array(3, 1, 2)[(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3]"
)

URL_RULES = ()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failed rules, and outcomes under the base and standard policies."""
    rule_results = materialize(
        quality.evaluate_rules(read_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(rule_results, quality.STANDARD_POLICY).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT {quality.build_accept_condition(quality.BASE_POLICY)} AS base_failed",
        "kept",
        "failed_bits",
        "policy",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the text's SHA-256 for use outside this corpus."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), with_sha256=True
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using an 80% similarity threshold on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4, percent=80)
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeated 20-word windows, with the SHA-256 of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(f"NOT {is_held_out}")
    )
    scores = score_toxicity(docs, model)
    return scores.selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_model(docs.where(f"NOT {is_held_out}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score"
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a training mix of 1.5 times the corpus word count, with at most two epochs per source."""
    return plan_mix(docs, SOURCE_WEIGHTS, volume=1.5, max_epochs=2)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per piece, with a CRC-32 checksum of its packed token ids."""
    set_default_arrow_batch_size(docs.sparkSession)
    pieces = explode_pieces(
        pack_sequences(
            docs, read_tokenizer(TOKENIZER_FILE, tokenizer_dir), capacity=1024, end_id=0
        )
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    )


def _is_in_fold(fold: int, of: int) -> str:
    return f"(crc32(CAST(doc_id AS string)) % {of} <=> {fold})"
