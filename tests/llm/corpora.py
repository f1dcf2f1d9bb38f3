"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import get_sample_data_dir
from tillhouse.sources.readers import create_local_dataframe

SAMPLE_DIR = get_sample_data_dir("sf0.01")

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "original",
    "kept",
    "size",
    "length",
    "salt",
    "words",
    "lines",
    "n_words",
    "failed_bits",
    "content",
    "digest",
    "sieved",
    "sieve_word",
    "component",
    "origin",
    "identity",
    "slot",
    "position",
    "score",
    "spans",
    "text_hash",
    "shares_prefix",
    "odd.name",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds share almost no n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5)))
        + "." * (i % 11 == 10 or i == num_words - 1)
        for i in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words with placeholders unique to the seed and position."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_texts() -> list[str | None]:
    """Return edge-case texts: null, empty, blank, tiny, very long, repeated, and unusual whitespace or characters."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "A",
        "a b",
        "a\x00 b",
        "no\u00a0break\u2003here\x85 and\x1c there",
        "😀 ÉÀ 中文 " * 9,
        "x" * 70_000,
        generate_text(900, 30_000),
        "one two three\r\none two three\r\n\n\none two three",
        "go " * 90,
        generate_text(901, 80),
        generate_text(901, 80),
        "it's  <|endoftext|>  \n\n 12 é ß\u00a0 end ",
        None,
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, source string"
    ).repartition(partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(table: str, data_dir: str = SAMPLE_DIR) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(sql: str, data_dir: str = SAMPLE_DIR) -> pa.Table:
    """Run a DuckDB query against the documents and pages tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()
