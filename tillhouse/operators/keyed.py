"""Skew-tolerant deduplication, joins, lookups and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from tillhouse.functions.columns import is_not_true
from tillhouse.operators.ranking import top_n_per_key


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key, sorted by the SQL ``order_by`` clause. Null keys are treated as equal."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def join_by_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe many-to-one join. ``lookup_df`` must have at most one row per key.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle, which is
    not the case after an aggregation on the join key. A null-safe join partitions by derived expressions rather than
    the raw keys. This gives each side its own shuffle and lets a later aggregation on the key do partial aggregation
    before it shuffles.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return df.join(lookup_df.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def lookup_by_keys(
    table: DataFrame, keys_df: DataFrame, key: str, *, ignore_case: bool = False
) -> DataFrame:
    """Perform a batch lookup, returning the rows of ``table`` whose ``key`` appears in ``keys_df``."""
    return _join_on_lookup_key(table, keys_df, key, ignore_case, "left_semi")


def find_missing_keys(
    table: DataFrame, keys_df: DataFrame, key: str, *, ignore_case: bool = False
) -> DataFrame:
    """Return the rows of ``keys_df`` whose ``key`` is null or missing from ``table``."""
    return _join_on_lookup_key(keys_df, table, key, ignore_case, "left_anti")


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    newest_first: str,
    is_delete: str = "false",
) -> DataFrame:
    """Upsert or delete whole rows in the snapshot, applying only the latest change for each key."""
    latest_changes = first_per_key(changes, keys, newest_first)
    unchanged = join_by_key(
        snapshot, changes.select(*keys).distinct(), keys, "left_anti"
    )
    return unchanged.unionByName(
        latest_changes.where(is_not_true(is_delete)).select(*snapshot.columns)
    )


def _join_on_lookup_key(
    left: DataFrame, right: DataFrame, key: str, ignore_case: bool, how: str
) -> DataFrame:
    join_key = (lower(key) if ignore_case else col(key)).alias("_compared")
    right_keys = right.select(join_key).dropna().distinct()
    return join_by_key(left.select("*", join_key), right_keys, ["_compared"], how).drop(
        "_compared"
    )
