"""Helpers for combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(single_row_dfs)
    return unioned.agg(
        *named(**{column: f"max({column})" for column in unioned.columns})
    )
