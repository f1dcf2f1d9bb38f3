"""Test the output of the silver and gold jobs, and that they can be rerun after a failure."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.helpers import (
    PLANS,
    assert_rows_equal,
    append_raw_file,
    run_duckdb_query,
    minute,
    make_raw_df,
    get_reference_sql,
    to_sorted_tuples,
)
from tillhouse.jobs import incremental, refresh
from tillhouse.jobs.running import StageFailed
from tillhouse.operators import silver
from tillhouse.operators.gold import Mart
from tillhouse.plans.ingest_sql import include_event_log_backlog
from tillhouse.plans.lakehouse_sql import CLEAN_SALES
from tillhouse.sources.readers import read_raw, stream_raw
from tillhouse.sources.tables import Table

MINUTES_PER_WEEK = 7 * 24 * 60


def make_order_event(
    event_id, order_id, event_minute, enqueued_minute, processed_minute
):
    return {
        "event_id": event_id,
        "event_type": "OrderEvent",
        "data": {"order_id": order_id, "total_amount": Decimal(event_id)},
        "event_timestamp": None if event_minute is None else minute(event_minute),
        "partition_id": 0,
        "event_enqueued_utc_time": minute(enqueued_minute),
        "event_processed_utc_time": minute(processed_minute),
    }


def test_refresh_reports_failed_stage_and_succeeds_on_retry(
    spark, odd_data, tmp_path, monkeypatch
):
    source = f"{odd_data}/bronze_events.parquet"
    silver_dir = f"{tmp_path}/silver"
    gold_dir = f"{tmp_path}/gold"
    original_replace = Table.replace

    def fail_on_payments_table(table, df):
        if table.path.endswith("/payments"):
            raise OSError("stopped by the test")
        return original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(StageFailed) as exc_info:
        patch.setattr(Table, "replace", fail_on_payments_table)
        refresh.refresh_lakehouse(spark, source, silver_dir, gold_dir)
    assert exc_info.value.stage == "silver/payments"
    assert not (tmp_path / "gold").exists()

    report = refresh.refresh_lakehouse(
        spark, source, silver_dir, gold_dir, database="marts"
    )
    assert_rows_equal(
        report, run_duckdb_query(odd_data, get_reference_sql("lakehouse_refresh"))
    )
    for name in refresh.GOLD_TABLES:
        assert_rows_equal(
            spark.table(f"marts.{name}"),
            run_duckdb_query(odd_data, get_reference_sql(f"gold_{name}")),
        )


def test_refresh_supports_named_bronze_table_and_date_partitioned_gold(
    spark, odd_data, tmp_path
):
    read_raw(spark, odd_data, "bronze_events").createOrReplaceTempView("landed")
    refresh.refresh_silver_table(spark, "landed", f"{tmp_path}/silver", silver.ORDERS)
    daily_df = refresh.refresh_gold_table(
        spark, f"{tmp_path}/silver", f"{tmp_path}/gold", "daily_orders", by_date=True
    )
    assert_rows_equal(
        daily_df, run_duckdb_query(odd_data, get_reference_sql("gold_daily_orders"))
    )
    assert list(tmp_path.glob("gold/daily_orders/**/day=2026-03-31"))


def test_load_merges_late_tied_and_undated_events_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def run_load(*rows, **options):
        if rows:
            append_raw_file(tmp_path, "bronze_events", rows)
        incremental.load_silver(
            stream_raw(spark, str(tmp_path), "bronze_events"),
            f"{tmp_path}/silver",
            **options,
        )
        silver_df = refresh.read_silver(spark, f"{tmp_path}/silver", silver.ORDERS)
        return to_sorted_tuples(silver_df.select("order_id", "total_amount")), set(
            silver_df.inputFiles()
        )

    _, initial_files = run_load(
        make_order_event(1, "a", 0, 5, 9 * MINUTES_PER_WEEK),
        make_order_event(2, "b", MINUTES_PER_WEEK, 5, 9 * MINUTES_PER_WEEK),
        grain="week",
    )
    merged_rows, merged_files = run_load(
        make_order_event(3, "tied", 0, 5, 9 * MINUTES_PER_WEEK),
        make_order_event(4, "undated", None, 5, 10 * MINUTES_PER_WEEK),
        make_order_event(5, "a", 0, 6, 10 * MINUTES_PER_WEEK),
        make_order_event(6, "b", MINUTES_PER_WEEK, 4, 10 * MINUTES_PER_WEEK),
        make_order_event(7, "weeks behind", 0, 5, 0),
    )
    assert merged_rows == [
        ("a", 1),
        ("b", 6),
        ("tied", 3),
        ("undated", 4),
        ("weeks behind", 7),
    ]
    assert [file.split("/")[-2] for file in initial_files - merged_files] == [
        "week=2026-03-09"
    ]
    assert run_load() == (merged_rows, merged_files)
    reloaded_rows, reloaded_files = run_load(mode="full")
    assert reloaded_rows == merged_rows and not merged_files & reloaded_files
    with pytest.raises(ValueError, match="mode"):
        run_load(mode="some")


def test_silver_is_unaffected_by_batch_boundaries_and_retry(
    spark, odd_data, tmp_path, monkeypatch
):
    original_append = Table.append
    load_ends = [datetime(2026, 3, 25, tzinfo=UTC)]

    def fail_on_existing_table(table, df):
        if table.exists:
            raise OSError("stopped by the test")
        return original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(StageFailed):
        patch.setattr(Table, "append", fail_on_existing_table)
        PLANS["silver_incremental_load"](
            spark, odd_data, str(tmp_path), load_ends=load_ends
        )
    result_df = PLANS["silver_incremental_load"](
        spark, odd_data, str(tmp_path), load_ends=load_ends
    )
    assert_rows_equal(
        result_df,
        run_duckdb_query(odd_data, get_reference_sql("silver_incremental_load")),
    )


def test_shared_lakehouse_matches_full_rebuild_and_serves_dashboard(
    spark, odd_data, tmp_path, monkeypatch
):
    lake_dir = str(tmp_path)

    def inject_failure(*_):
        raise OSError("stopped by the test")

    PLANS["lakehouse_refresh"](spark, odd_data, lake_dir, database="live")
    PLANS["lakehouse_refresh"](spark, odd_data, database="live")
    assert all(
        lake_dir in file for file in spark.table("live.order_status").inputFiles()
    )
    daily_df = PLANS["gold_incremental_refresh"](spark, odd_data, lake_dir)
    assert_rows_equal(
        daily_df,
        run_duckdb_query(odd_data, get_reference_sql("gold_incremental_refresh")),
    )
    with monkeypatch.context() as patch, pytest.raises(StageFailed, match="gold"):
        patch.setattr(Mart, "combined", inject_failure)
        PLANS["hub_to_gold_incremental"](
            spark, odd_data, lake_dir, load_ends=[datetime(2026, 3, 25, tzinfo=UTC)]
        )
    PLANS["hub_to_gold_incremental"](
        spark, odd_data, lake_dir, load_ends=[], database="live"
    )
    for name in refresh.GOLD_TABLES:
        assert_rows_equal(
            spark.table(f"live.{name}").drop("day"),
            run_duckdb_query(
                odd_data, include_event_log_backlog(get_reference_sql(f"gold_{name}"))
            ),
        )

    kpis_df = PLANS["dashboard_kpis"](spark, "unused", lake_dir)
    files_before = set(tmp_path.rglob("part-*"))
    assert_rows_equal(
        kpis_df,
        run_duckdb_query(
            odd_data,
            include_event_log_backlog(
                f"SELECT * FROM ({get_reference_sql('dashboard_kpis')})"
            ),
        ),
    )
    assert {
        file.removeprefix(f"file://{lake_dir}/").split("/")[0]
        for file in kpis_df.inputFiles()
    } == {"gold"}
    PLANS["hub_to_gold_incremental"](spark, odd_data, lake_dir, load_ends=[])
    assert set(tmp_path.rglob("part-*")) == files_before


def test_daily_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    initial_df = make_raw_df(
        spark,
        "bronze_events",
        [
            make_order_event(1, "a", 0, 0, 0),
            make_order_event(2, "b", MINUTES_PER_WEEK, 0, 0),
        ],
    )
    late_df = make_raw_df(
        spark,
        "bronze_events",
        [make_order_event(3, "c", 1, 0, 0), make_order_event(4, "d", None, 0, 0)],
    )
    incremental.refresh_daily_orders(initial_df, initial_df, str(tmp_path))
    files_before = set(Table(spark, tmp_path, "daily_orders").read().inputFiles())
    for _ in range(2):
        assert set(
            incremental.refresh_daily_orders(
                initial_df.union(late_df), late_df, str(tmp_path)
            )
        ) == {minute(0).date(), None}
        daily_df = Table(spark, tmp_path, "daily_orders").read()
        assert to_sorted_tuples(daily_df.select("order_date", "total_revenue")) == [
            (None, 4),
            (minute(0), 4),
            (minute(MINUTES_PER_WEEK), 2),
        ]
        assert [
            file.split("/")[-2] for file in files_before & set(daily_df.inputFiles())
        ] == ["day=2026-03-09"]


def test_sales_append_is_idempotent_regardless_of_batching(spark, odd_data, tmp_path):
    bronze_df = read_raw(spark, odd_data, "bronze_events")
    first_batch_filter = "event_processed_utc_time < TIMESTAMP '2026-02-15 00:00:00Z'"
    incremental.append_sales(bronze_df.where(first_batch_filter), f"{tmp_path}/silver")
    incremental.append_sales(
        bronze_df.where(f"NOT {first_batch_filter}"), f"{tmp_path}/silver"
    )
    sales_df = PLANS["silver_sales_append"](spark, odd_data, str(tmp_path))
    assert_rows_equal(
        sales_df.where("processed_at IS NOT NULL").drop("processed_at"),
        run_duckdb_query(odd_data, CLEAN_SALES),
    )


def test_sales_schema_evolution_leaves_new_column_null_in_existing_rows(
    spark, tmp_path
):
    def make_sale_df(order_id, extra_fields=""):
        return spark.sql(
            f"""
            SELECT 1L AS event_id, 'OrderCreated' AS event_type, now() AS event_timestamp,
                   now() AS event_processed_utc_time,
                   struct('{order_id}' AS order_id, 'ann' AS customer_id, '9.99' AS total_amount {extra_fields}) AS data"""
        )

    incremental.append_sales(make_sale_df("old"), str(tmp_path))
    sales_df = incremental.append_sales(
        make_sale_df("new", ", 'SPRING' AS coupon"), str(tmp_path), {"coupon": "string"}
    )
    assert to_sorted_tuples(sales_df.select("order_id", "total_amount", "coupon")) == [
        ("new", Decimal("9.99"), "SPRING"),
        ("old", Decimal("9.99"), None),
    ]
    with pytest.raises(ValueError, match="coupon is stored as string"):
        incremental.append_sales(
            make_sale_df("newer", ", 7 AS coupon"), str(tmp_path), {"coupon": "int"}
        )
