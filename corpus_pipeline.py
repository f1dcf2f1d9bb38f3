"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. Every stage except the last returns input rows unchanged and
preserves all columns, regardless of their names. Texts are never truncated, and an empty input produces an empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import quality
from tillhouse.llm.corpus import set_default_arrow_batch_size, read_table
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.queries import build_packing_manifest, plan_training_mix
from tillhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the standard quality policy, including null and empty texts. IDs are ignored."""
    return quality.drop_rejected(docs, quality.STANDARD_POLICY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest ID. Null and empty texts compare equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% Jaccard similarity over five-word shingles).

    Rows with no words or a null ID are always kept. Rows that share an ID are kept or dropped together.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight, sampling each document at most twice and preserving its ID.

    Documents with no words are dropped. Null is a distinct source, and duplicates must match on ID, source and text.
    """
    return plan_training_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences, including each duplicate. A null or empty text produces one token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
