"""Defaults and input loaders shared by the plans."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import as_utc, timestamp_literal
from tillhouse.jobs.refresh import GOLD_TABLES, read_silver
from tillhouse.operators import silver
from tillhouse.sources.readers import read_raw
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import Table

# Default as-of time for reports. Nothing reads the wall clock, so reports are reproducible.
NOW = datetime(2026, 3, 31, 20, tzinfo=UTC)
TODAY = NOW.date()

# When the ``products`` table was exported.
CATALOG_EXPORT_TIME = datetime(2026, 3, 1, tzinfo=UTC)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the plan's output directory, defaulting to a new scratch path."""
    return str(out_dir) if out_dir else new_scratch_path(spark, "output")


def load_silver_table(
    spark: SparkSession,
    data_dir: str,
    table: silver.SilverTable,
    lake_dir: str | None = None,
) -> DataFrame:
    """Read a silver table from ``lake_dir`` if given, otherwise compute it from bronze."""
    if lake_dir:
        return read_silver(spark, f"{lake_dir}/silver", table)
    return silver.build_silver_table(read_raw(spark, data_dir, "bronze_events"), table)


def load_silver_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read the silver sales table from ``lake_dir`` if given, otherwise compute it from bronze."""
    if lake_dir:
        return Table(spark, lake_dir, "silver/sales").read()
    return silver.clean_sales(read_raw(spark, data_dir, "bronze_events"))


def load_mart(
    spark: SparkSession, data_dir: str, name: str, lake_dir: str | None = None
) -> DataFrame:
    """Read a gold table from ``lake_dir`` if given, otherwise compute it from bronze."""
    if lake_dir:
        return Table(spark, lake_dir, f"gold/{name}").read()
    return GOLD_TABLES[name].build(
        load_silver_table(spark, data_dir, GOLD_TABLES[name].source)
    )


def load_raw_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named raw tables and return them in the same order."""
    return [read_raw(spark, data_dir, name) for name in table_names]


def split_into_loads(
    stream: DataFrame, feed: str, time_column: str, cutoffs: Sequence[datetime]
) -> Iterator[tuple[str, DataFrame]]:
    """Split a stream at the cutoff times. Each load gets its own feed name so its progress is tracked separately."""
    for cutoff in cutoffs:
        yield f"{feed}_before_{as_utc(cutoff):%Y%m%d_%H%M%S_%f}", stream.where(
            f"{time_column} < {timestamp_literal(cutoff)}"
        )
        stream = stream.where(f"{time_column} >= {timestamp_literal(cutoff)}")
    yield feed, stream
