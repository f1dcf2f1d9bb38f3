"""Helpers for building test tables and comparing query results."""

import importlib
import importlib.util
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.index import all_plans
from tillhouse.sources.schemas import RAW_SCHEMAS

PLANS = all_plans()
START = datetime(2026, 3, 2, tzinfo=UTC)


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def minute(offset: float) -> datetime:
    """Return the timestamp ``offset`` minutes after ``START`` (midnight UTC on a Monday)."""
    return START + timedelta(minutes=offset)


def get_reference_sql(plan_name: str) -> str | None:
    """Return the DuckDB reference query for a plan, or None if it has none."""
    module = f"{PLANS[plan_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), plan_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def make_raw_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table]))
    )


def make_raw_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with a raw table's schema."""
    return spark.createDataFrame(make_raw_arrow_table(table, rows))


def append_raw_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write the rows as a new Parquet part file in a raw table's directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_raw_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in RAW_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to a sorted list of tuples, normalizing timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    ]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that two results have the same rows, ignoring order. Floats are compared with a tolerance."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    records_written = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return records_written


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return 1, float(f"{value:.7g}")
    return 1, repr(value) if isinstance(value, (list, dict)) else value


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
