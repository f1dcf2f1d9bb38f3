"""Batch and streaming readers."""

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import RAW_SCHEMAS

Source = DataFrame | str


def read_source(
    spark: SparkSession,
    source: Source,
    *,
    file_format: str = "parquet",
    schema: str | StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a path (any string containing a slash) or a catalog table. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    reader = spark.read.options(**(options or {}))
    return (
        reader.load(source, file_format, schema)
        if "/" in source
        else reader.table(source)
    )


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<table>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(
        f"{literal_path(data_dir)}/{table}.parquet"
    )


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a raw table as a stream, optionally limiting the number of files or bytes per micro-batch."""
    rate_limits = {
        "maxFilesPerTrigger": files_per_trigger,
        "maxBytesPerTrigger": bytes_per_trigger,
    }
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    reader = reader.options(
        **{option: limit for option, limit in rate_limits.items() if limit is not None}
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or a directory.
    return reader.parquet(f"{literal_path(data_dir)}/{{{table}.parquet}}")


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow so that reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
