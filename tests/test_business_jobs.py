"""Tests for the persisted output and idempotency of the order, stock and account jobs."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, from_json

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
from tillhouse.jobs import accounts
from tillhouse.plans.common_sql import LINES
from tillhouse.plans.shoppers_sql import VIEWS_WITH_DEFAULTS
from tillhouse.sources.readers import read_raw
from tillhouse.sources.tables import Table


@pytest.fixture
def run(spark, odd_data, tmp_path):
    return lambda name, **options: PLANS[name](
        spark, odd_data, str(tmp_path), **options
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path: spark.read.parquet(str(tmp_path / path))


@pytest.mark.parametrize(
    "name",
    [
        "catalog_merge",
        "init_inventory",
        "fulfil_reservations",
        "apply_adjustments",
        "register_customers",
        "release_stale_holds",
    ],
)
def test_job_is_idempotent(run, odd_data, name):
    run(name)
    assert_rows_equal(run(name), run_duckdb_query(odd_data, get_reference_sql(name)))


def test_accepted_orders_are_pending_with_catalog_names_and_prices(
    run, stored, odd_data
):
    run("price_orders")
    pending_df = stored("pricing/orders/verdict=accepted").where("status = 'Pending'")
    lines_df = pending_df.selectExpr("order_id", "posexplode(items)")
    assert_rows_equal(
        lines_df.selectExpr("order_id", "pos + 1 AS line_number", "col.*"),
        run_duckdb_query(
            odd_data,
            f"""
        SELECT order_id, line_number, product_id, name AS product_name, price AS unit_price, quantity
        FROM {LINES} JOIN products USING (product_id) JOIN ({get_reference_sql('price_orders')}) USING (order_id)
        WHERE accepted""",
        ),
    )


def test_reserved_order_items_are_held_for_30_minutes(run, stored, odd_data):
    run("check_reservations")
    assert_rows_equal(
        stored("reservations/holds"),
        run_duckdb_query(
            odd_data,
            f"""
        SELECT order_id, line_number, product_id, quantity, 'Reserved' AS status, created_at,
               created_at + INTERVAL 30 MINUTE AS expires_at
        FROM {LINES} JOIN ({get_reference_sql('check_reservations')}) USING (order_id) WHERE outcome = 'reserved'""",
        ),
    )


def test_checkout_writes_one_request_per_cart_with_order_item_schema(
    spark, run, stored, odd_data
):
    totals_df = run("cart_checkout")
    requests_df = stored("checkout/order_requests")
    assert (
        dict(requests_df.dtypes)["items"]
        == dict(read_raw(spark, odd_data, "placed_orders").dtypes)["items"]
    )
    expected_totals = [
        (
            row.customer_id,
            len(row["items"]),
            sum(item.unit_price * item.quantity for item in row["items"]),
        )
        for row in requests_df.collect()
    ]
    assert_rows_equal(
        totals_df.select("customer_id", "request_lines", "request_amount"),
        expected_totals,
    )


def test_adjusted_inventory_matches_latest_adjustment_per_product(
    run, stored, odd_data
):
    run("apply_adjustments")
    assert_rows_equal(
        stored("adjustments/inventory").select("product_id", "quantity_on_hand"),
        run_duckdb_query(
            odd_data,
            f"""
        SELECT product_id,
               coalesce(last(on_hand_after ORDER BY moved_at, movement_id), max(quantity_on_hand)) AS quantity_on_hand
        FROM inventory_items LEFT JOIN (({get_reference_sql('apply_adjustments')}) NATURAL JOIN stock_movements) USING (product_id)
        GROUP BY 1""",
        ),
    )


def test_fulfilled_holds_sum_to_stock_deductions(run, stored):
    deductions_df = (
        run("fulfil_reservations")
        .where("holds_fulfilled > 0")
        .select("product_id", "units_fulfilled")
    )
    holds_df = stored("fulfilment/holds").where("status = 'Fulfilled'")
    assert (
        to_sorted_tuples(deductions_df)
        == to_sorted_tuples(holds_df.groupBy("product_id").sum("units"))
        != []
    )


def test_stale_holds_are_released_in_order_when_reserved_stock_is_sufficient(
    spark, tmp_path
):
    holds = [("failed", 2), ("too_large", 9), ("expired", 1), ("paid", 1)]
    append_raw_file(
        tmp_path,
        "inventory_items",
        [{"product_id": "p", "quantity_on_hand": 50, "quantity_reserved": -8}],
    )
    append_raw_file(
        tmp_path,
        "stock_movements",
        [
            {
                "movement_id": index,
                "product_id": "p",
                "kind": "Reserve",
                "moved_at": minute(index),
                "quantity": units,
                "order_id": order_id,
            }
            for index, (order_id, units) in enumerate(holds)
        ],
    )
    append_raw_file(
        tmp_path,
        "order_events",
        [
            {"order_id": "failed", "event_type": "PaymentFailed"},
            {"order_id": "paid", "event_type": "PaymentProcessed"},
        ],
    )
    outcomes_df = PLANS["release_stale_holds"](spark, str(tmp_path), str(tmp_path))
    assert to_sorted_tuples(
        outcomes_df.select("order_id", "outcome", "reserved_after")
    ) == [
        ("expired", "released", 2),
        ("failed", "released", 3),
        ("too_large", "refused", 3),
    ]
    released_df, inventory_df = (
        spark.read.parquet(f"{tmp_path}/releases/{name}")
        for name in ("holds", "inventory")
    )
    assert to_sorted_tuples(released_df.select("order_id", "status")) == [
        ("expired", "Expired"),
        ("failed", "Canceled"),
    ]
    assert to_sorted_tuples(
        inventory_df.select("quantity_on_hand", "quantity_reserved")
    ) == [(50, 2)]


def test_stock_is_restored_exactly_once_after_failed_run(
    run, stored, odd_data, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "tillhouse.operators.reservations.restock_catalog", simulate_failure
        )
        run("restore_cancelled_stock")
    assert_rows_equal(
        run("restore_cancelled_stock"),
        run_duckdb_query(odd_data, get_reference_sql("restore_cancelled_stock")),
    )
    assert run("restore_cancelled_stock").isEmpty()
    assert_rows_equal(
        stored("restoration/catalog").select("product_id", "stock_quantity"),
        run_duckdb_query(
            odd_data,
            f"""
        SELECT product_id, coalesce(stock_after, stock_quantity) AS stock_quantity
        FROM products LEFT JOIN ({get_reference_sql('restore_cancelled_stock')}) USING (product_id)""",
        ),
    )


def test_rejects_email_registered_in_previous_run(spark, tmp_path):
    # The names and email addresses are synthetic.
    def register(*requests):
        rows = [
            {
                "request_id": request_id,
                "customer_id": f"c{request_id}",
                "action": "Register",
                "requested_at": minute(request_id),
                "email": email,
                "first_name": "Ada",
                "last_name": "Example",
            }
            for request_id, email in requests
        ]
        outcomes_df = accounts.register_customers(
            make_raw_df(spark, "customer_requests", rows), str(tmp_path)
        )
        return to_sorted_tuples(outcomes_df.select("request_id", "email", "outcome"))

    assert register((5, "ADA@EXAMPLE.TEST")) == [(5, "ada@example.test", "registered")]
    assert register((1, "Ada@example.test"), (2, "bo@example.test")) == [
        (1, "ada@example.test", "duplicate"),
        (2, "bo@example.test", "registered"),
    ]
    assert to_sorted_tuples(
        Table(spark, tmp_path, "customers").read().select("customer_id", "full_name")
    ) == [
        ("c2", "Ada Example"),
        ("c5", "Ada Example"),
    ]


def test_erasure_removes_only_erased_customers_data_and_purges_old_files(
    spark, run, stored, odd_rows, tmp_path
):
    requests_df = make_raw_df(spark, "customer_requests", odd_rows["customer_requests"])
    accounts.erase_customers(
        {"customer_requests": requests_df}, requests_df.limit(0), str(tmp_path)
    )
    old_files = list(tmp_path.rglob("part-*"))
    run("customer_erasure")
    assert old_files and not any(file.exists() for file in old_files)
    erased_ids = {
        row["customer_id"]
        for row in odd_rows["customer_requests"]
        if row["action"] == "Delete"
    }

    def redact(record, owner_column, *pii_columns):
        return (
            {**record, **dict.fromkeys([owner_column, *pii_columns])}
            if record and record[owner_column] in erased_ids
            else record
        )

    expected = {
        "customer_requests": [
            row
            for row in odd_rows["customer_requests"]
            if row["customer_id"] not in erased_ids
        ],
        "behaviour_events": [
            row
            for row in odd_rows["behaviour_events"]
            if row["customer_id"] not in erased_ids
        ],
        "placed_orders": [
            redact(row, "customer_id", "customer_email", "customer_name", "notes")
            for row in odd_rows["placed_orders"]
        ],
        "payment_events": [
            redact(row, "user_id") for row in odd_rows["payment_events"]
        ],
        "bronze_events": [
            {**row, "data": redact(row["data"], "customer_id")}
            for row in odd_rows["bronze_events"]
        ],
    }
    for table, rows in expected.items():
        assert rows != odd_rows[table]
        assert_rows_equal(stored(f"erased/{table}"), make_raw_df(spark, table, rows))


def test_exported_records_round_trip_through_json(spark, run, stored, odd_data):
    run("customer_data_export")
    orders_df = read_raw(spark, odd_data, "placed_orders")
    records_df = stored("customer_export").where("table_name = 'placed_orders'")
    parsed_df = (
        records_df.select(from_json("record", orders_df.schema).alias("row"))
        .select("row.*")
        .distinct()
    )
    expected_df = orders_df.join(
        read_raw(spark, odd_data, "export_requests"), "customer_id", "left_semi"
    )
    assert_rows_equal(
        parsed_df.where("customer_id IS NOT NULL"),
        expected_df.select(*orders_df.columns).distinct(),
    )
    assert parsed_df.subtract(orders_df).isEmpty()


def test_export_includes_records_linked_only_by_order_id(spark, tmp_path):
    rows_by_table = {
        "export_requests": [{"customer_id": "ann"}],
        "placed_orders": [
            {"order_id": "own", "customer_id": "ann"},
            {"order_id": "other", "customer_id": "bob"},
        ],
        "order_events": [
            {"event_id": 1, "order_id": "own"},
            {"event_id": 2, "order_id": "other"},
        ]
        * 2,
        "payment_events": [{"order_id": "own", "user_id": "ann"}],
        "bronze_events": [{"event_type": "PaymentEvent", "data": {"order_id": "own"}}],
    }
    for table in accounts.EXPORT_OWNER_COLUMNS | accounts.ORDER_ID_COLUMNS:
        append_raw_file(tmp_path, table, rows_by_table.get(table, []))
    assert_rows_equal(
        PLANS["customer_data_export"](spark, str(tmp_path)),
        [("ann", table, 1) for table in rows_by_table],
    )


def test_validation_applies_extra_rules_and_uppercases_accepted_currencies(run, stored):
    run(
        "validate_records",
        extra_rules={
            "payment": {"amount": col("amount") < 50, "gateway": "gateway_id = 'g-1'"}
        },
    )
    accepted_rows = stored("records/accepted/payment").collect()
    assert {row.currency for row in accepted_rows} == {"USD", "EUR", "😀😀😀"}
    assert all(
        0 <= row.amount < Decimal(50) and row.gateway_id == "g-1"
        for row in accepted_rows
    )
    failed_fields = {
        row.failed_fields for row in stored("records/quarantine/payment").collect()
    }
    assert {"amount", "gateway", "amount,currency"} <= failed_fields


def test_product_views_preserve_session_id_or_generate_unique_one(
    run, stored, odd_data
):
    views_df = run("capture_product_views")
    without_generated_ids_df = views_df.withColumn(
        "session_id", expr("if(session_generated, NULL, session_id)")
    )
    assert_rows_equal(
        without_generated_ids_df, run_duckdb_query(odd_data, VIEWS_WITH_DEFAULTS)
    )
    sessions_df = views_df.groupBy("session_id").agg(
        expr("count(*) AS views"), expr("any(session_generated) AS is_new")
    )
    assert {
        (row.views, bool(row.session_id))
        for row in sessions_df.where("is_new").collect()
    } == {(1, True)}
    assert set(stored("behaviour").first().properties) == {
        "product_name",
        "category",
        "source",
    }
