"""Tests that sliced windows match standard window functions and keep each slice small under key skew."""

import re

import pytest

from tests.helpers import (
    PLANS,
    assert_rows_equal,
    run_duckdb_query,
    get_physical_plan,
    settings,
    count_shuffled_rows,
    get_reference_sql,
)
from tillhouse.operators.timelines import (
    SLICE_COLUMN,
    SLICE_ROWS_SETTING,
    TASK_ROWS_SETTING,
    Timelines,
)

ORDER = ["moment", "id"]


@pytest.fixture
def rows(spark):
    return spark.range(6000, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN NULL ELSE string(id % 500) END AS key",
        "if(id % 50 = 0, NULL, pmod(hash(id), 7)) AS moment",
        "if(id % 97 = 0, id % 13 - 6, NULL) AS rare",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("rows_per_slice", [1, 40, 1_000_000])
def test_operations_match_standard_window_functions(rows, keys, rows_per_slice):
    timelines = Timelines.of(rows, keys, ORDER, rows_per_slice=rows_per_slice)
    assert timelines.has_hot_keys == (rows_per_slice < 1000)
    result = (
        timelines.running_sums(n="1", total="rare")
        .previous(before="rare")
        .following(after="rare")
    )
    partition_clause = f"PARTITION BY {keys[0] if keys else 0}"
    assert_rows_equal(
        result.lowest(least="rare").rows,
        rows.selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY moment, id) AS n",
            f"coalesce(sum(rare) OVER ({partition_clause} ORDER BY moment, id), 0) AS total",
            f"lag(rare) IGNORE NULLS OVER ({partition_clause} ORDER BY moment, id) AS before",
            f"lead(rare) IGNORE NULLS OVER ({partition_clause} ORDER BY moment, id) AS after",
            f"min(rare) OVER ({partition_clause}) AS least",
        ),
    )


def test_hot_key_is_split_even_when_timestamps_tie(rows):
    sliced_df = Timelines.of(
        rows.selectExpr("id", "key", "0 AS moment"), ["key"], ORDER, rows_per_slice=40
    ).sliced
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN)
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < 400
    )


@pytest.mark.parametrize("most_cuts", [15, 50_000])
def test_heavily_duplicated_rows_are_deduplicated_before_shuffle_by_key(
    spark, rows, monkeypatch, most_cuts
):
    monkeypatch.setattr("tillhouse.operators.timelines.MAX_CUTS", most_cuts)
    duplicated_df = rows.union(spark.range(3000).selectExpr("-1L", "'hot'", "0", "5L"))
    with settings(spark, {SLICE_ROWS_SETTING: "40"}):
        numbered_df = (
            Timelines.of(duplicated_df, ["key"], ORDER, drop_repeats=True)
            .numbered("n")
            .rows
        )
    assert "REPARTITION_BY_COL" not in get_physical_plan(numbered_df)
    assert tuple(
        numbered_df.where("key = 'hot'")
        .selectExpr("count(DISTINCT n)", "max(n)")
        .first()
    ) == (2001, 2001)


@pytest.mark.parametrize("partitions", ["8", "2000"])
def test_slice_count_is_bounded(spark, rows, monkeypatch, partitions):
    monkeypatch.setattr("tillhouse.operators.timelines.MAX_CUTS", 30)
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        timelines = Timelines.of(rows, [], ORDER, rows_per_slice=1)
    assert timelines.sliced.select(SLICE_COLUMN).distinct().count() <= 31
    assert (
        timelines.numbered("n").rows.selectExpr("count(DISTINCT n) = max(n)").first()[0]
    )


@pytest.mark.parametrize("drop_repeats", [False, True])
@pytest.mark.parametrize("most_cuts", [100, 50_000])
def test_large_input_uses_more_partitions_without_extra_shuffle(
    spark, monkeypatch, most_cuts, drop_repeats
):
    monkeypatch.setattr("tillhouse.operators.timelines.MAX_CUTS", most_cuts)
    large_df = spark.range(30_000, numPartitions=3).selectExpr("id", "id % 6000 AS key")
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        numbered_df = (
            Timelines.of(
                large_df, ["key"], ["id"], drop_repeats=drop_repeats, rows_per_slice=40
            )
            .numbered("n")
            .rows
        )
    assert get_physical_plan(numbered_df).count("Exchange hashpartitioning") == 1
    checks_df = numbered_df.selectExpr(
        "spark_partition_id() AS task", "n = id DIV 6000 + 1 AS is_right"
    )
    partition_counts = checks_df.groupBy("task", "is_right").count().collect()
    assert all(row.is_right and row["count"] < 2000 for row in partition_counts)
    assert sum(row["count"] for row in partition_counts) == 30_000


@pytest.mark.parametrize(("copies", "shuffles"), [(200, 1), (9000, 2)])
def test_deduplicating_large_input_does_not_reshuffle_other_rows(
    spark, rows, copies, shuffles
):
    duplicated_df = rows.union(rows.where("id < 100")).union(
        spark.range(copies).selectExpr("-1L", "NULL", "NULL", "5L")
    )
    with settings(
        spark,
        {
            SLICE_ROWS_SETTING: "40",
            TASK_ROWS_SETTING: "700",
            "spark.sql.shuffle.partitions": "4",
        },
    ):
        numbered_df = (
            Timelines.of(duplicated_df, ["key"], ORDER, drop_repeats=True)
            .numbered("n")
            .rows
        )
    assert get_physical_plan(numbered_df).count("Exchange hashpartitioning") == shuffles
    assert 6000 < count_shuffled_rows(numbered_df) < 6500
    expected_df = duplicated_df.distinct().selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY moment, id) AS n"
    )
    assert_rows_equal(numbered_df, expected_df)


def test_sessionization_partition_count_scales_with_event_count(
    spark, odd_rows, odd_data
):
    with settings(
        spark,
        {
            SLICE_ROWS_SETTING: "4",
            TASK_ROWS_SETTING: str(len(odd_rows["behaviour_events"]) // 30),
        },
    ):
        visits_df = PLANS["shopping_visits"](spark, odd_data)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(customer_id#\d+, _slice#\d+, (\d+)\)",
        get_physical_plan(visits_df),
    )
    assert 20 < int(num_partitions) < 40
    assert_rows_equal(
        visits_df, run_duckdb_query(odd_data, get_reference_sql("shopping_visits"))
    )
