"""Corpus table schemas, readers and document column helpers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.readers import literal_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already configures a size.

    The JVM and the worker each hold about two copies of a batch, all off-heap. The size does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "4m")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{literal_path(data_dir)}/{table_name}.parquet"
    )


def select_text_columns(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select only ``doc_id``, ``text`` (null becomes empty) and ``extra_exprs``, to avoid column name collisions."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "coalesce(CAST(text AS string), '') AS text",
        *extra_exprs,
    )


def select_with_original_row(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Like ``select_text_columns``, but keep the input row in an ``original`` struct. Restore it with ``original.*``."""
    return select_text_columns(docs, "struct(*) AS original", *extra_exprs)
