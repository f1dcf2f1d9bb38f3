"""Streaming tests that feed the edge-case dataset in out-of-order batches, with crashes and replays in between."""

import json
from contextlib import contextmanager, suppress
from datetime import timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    PLANS,
    assert_rows_equal,
    append_raw_file,
    run_duckdb_query,
    minute,
    get_reference_sql,
    to_sorted_tuples,
)
from tillhouse.jobs.refresh import refresh_lakehouse
from tillhouse.plans.lakehouse_sql import SILVER_INCREMENTAL_LOAD
from tillhouse.sources.envelopes import (
    to_bronze,
    get_fact_column_mapping,
    from_kafka,
    parse_typed_events,
)
from tillhouse.sources.readers import stream_raw
from tillhouse.sources.schemas import FACT_TYPES
from tillhouse.sources.tables import Table
from tillhouse.streaming import consumers, ingest, monitors
from tillhouse.streaming.cart_alerts import CartAlerts
from tillhouse.streaming.runtime import run_to_end

NUM_BATCHES = 3


def append_input_batch(data_dir, odd_rows, batch_index):
    for table, rows in odd_rows.items():
        append_raw_file(data_dir, table, rows[batch_index::NUM_BATCHES])


def run_with_crash_before_commit(spark, plan_name, odd_rows, tmp_path, monkeypatch):
    """Run a plan after each input batch, simulating a crash between the second batch's write and checkpoint commit."""
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "out"
    original_write = Table.replace_partitions

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("stopped by the test")

    append_input_batch(data_dir, odd_rows, 0)
    PLANS[plan_name](spark, data_dir, str(output_dir))
    append_input_batch(data_dir, odd_rows, 1)
    if list(output_dir.rglob("_spark_metadata")):
        # A file sink runs none of our code, so there is nowhere to inject a failure. Delete the batch's commit instead.
        existing_commits = set(output_dir.rglob("commits/*"))
        PLANS[plan_name](spark, data_dir, str(output_dir))
        for commit_file in set(output_dir.rglob("commits/*")) - existing_commits:
            commit_file.unlink()
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Table, "replace_partitions", write_then_fail)
            PLANS[plan_name](spark, data_dir, str(output_dir))
    append_input_batch(data_dir, odd_rows, 2)
    return data_dir, PLANS[plan_name](spark, data_dir, str(output_dir))


@contextmanager
def unreadable(files):
    """Temporarily corrupt files so that reads fail, and assert that they were not rewritten before restoring them."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in original_contents:
        file.write_bytes(b"spoiled for the test")
    yield
    assert original_contents and all(
        file.read_bytes() == b"spoiled for the test" for file in original_contents
    )
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.mark.parametrize(
    "name",
    [
        "capture_facts_stream",
        "route_events_stream",
        "notification_outbox_stream",
        "catalog_replica_stream",
        "sales_per_minute_stream",
        "top_viewed_products_stream",
        "conversion_funnel_stream",
        "running_metrics_stream",
        "abandoned_cart_alerts_stream",
        "low_stock_alerts_stream",
    ],
)
def test_result_is_independent_of_arrival_order_batching_and_crashes(
    spark, name, odd_rows, tmp_path, monkeypatch
):
    data_dir, result_df = run_with_crash_before_commit(
        spark, name, odd_rows, tmp_path, monkeypatch
    )
    assert_rows_equal(result_df, run_duckdb_query(data_dir, get_reference_sql(name)))


@pytest.mark.parametrize(
    "name",
    [
        "sales_per_minute_stream",
        "top_viewed_products_stream",
        "abandoned_cart_alerts_stream",
        "catalog_replica_stream",
    ],
)
def test_later_batches_do_not_read_or_rewrite_unaffected_partitions(
    spark, name, tmp_path
):
    def append_and_run(day, product_id):
        event_time = minute(day * 1440)
        append_raw_file(
            tmp_path,
            "bronze_events",
            [{"event_type": "OrderCreated", "event_timestamp": event_time}],
        )
        append_raw_file(
            tmp_path,
            "behaviour_events",
            [
                {
                    "event_id": 2 * day + offset,
                    "event_time": event_time,
                    "received_at": event_time,
                    "customer_id": "c",
                    "event_type": event_type,
                }
                for offset, event_type in enumerate(("View", "AddToCart"))
            ],
        )
        append_raw_file(
            tmp_path,
            "product_changes",
            [
                {
                    "change_id": day,
                    "product_id": product_id,
                    "change_type": "Updated",
                    "changed_at": event_time,
                }
            ],
        )
        return PLANS[name](spark, str(tmp_path), f"{tmp_path}/out")

    append_raw_file(tmp_path, "placed_orders", [])
    append_and_run(0, "old")
    initial_partitions = {
        file.parent for file in tmp_path.glob("out/*/*/[bdm]*=*/part-*")
    }
    append_and_run(40, "new")
    with unreadable(
        file for partition in initial_partitions for file in partition.glob("part-*")
    ):
        for day in (41, 42):
            # The plan reads the full table after its stream terminates; that read is allowed to fail.
            with suppress(Py4JJavaError):
                append_and_run(day, "new")
    assert_rows_equal(
        append_and_run(43, "new"), run_duckdb_query(tmp_path, get_reference_sql(name))
    )


def test_silver_stream_deduplicates_to_one_source_row_per_event(
    spark, odd_rows, tmp_path, monkeypatch
):
    data_dir, result_df = run_with_crash_before_commit(
        spark, "silver_dedup_stream", odd_rows, tmp_path, monkeypatch
    )
    assert_rows_equal(
        result_df.drop("measure", "event_enqueued_utc_time"),
        run_duckdb_query(
            data_dir,
            f"""
        SELECT table_name, entity_id, if(table_name = 'inventory', order_id, NULL) AS inventory_order_id,
               event_timestamp FROM ({SILVER_INCREMENTAL_LOAD})""",
        ),
    )
    source_rows = run_duckdb_query(
        data_dir,
        """
        SELECT data.order_id, event_timestamp, data.total_amount, event_enqueued_utc_time
        FROM bronze_events WHERE event_type = 'OrderEvent'""",
    )
    deduplicated_df = result_df.where("table_name = 'orders'").drop(
        "table_name", "inventory_order_id"
    )
    assert set(to_sorted_tuples(deduplicated_df)) <= set(to_sorted_tuples(source_rows))


def test_bronze_is_partitioned_by_type_and_day_without_data_loss(
    spark, odd_rows, tmp_path
):
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "out"
    for batch_indices in ([0, 1], [2]):
        for batch_index in batch_indices:
            append_input_batch(data_dir, odd_rows, batch_index)
        messages_df = stream_raw(spark, data_dir, "hub_messages", files_per_trigger=1)
        query = ingest.start_bronze(messages_df, str(output_dir), interval=None)
        run_to_end(query)
        assert len(query.recentProgress) == len(batch_indices)
    bronze_df = ingest.read_bronze(spark, str(output_dir))
    assert_rows_equal(
        bronze_df, run_duckdb_query(data_dir, get_reference_sql("hub_to_bronze_stream"))
    )
    assert bronze_df.count() + ingest.read_rejects(
        spark, str(output_dir)
    ).count() == len(odd_rows["hub_messages"])
    assert (
        output_dir
        / "messages/layer=bronze/event_type=OrderEvent/year=2026/month=3/day=31"
    ).is_dir()
    assert_rows_equal(
        ingest.read_bronze(spark, str(output_dir), ["007", "Ünï"]),
        bronze_df.where("event_type IN ('007', 'Ünï')"),
    )


def test_facts_are_stored_when_forwarding_fails_and_forwarded_once_on_recovery(
    spark, odd_rows, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    facts_dir = str(tmp_path / "facts")

    def failing_encoder(facts_df, _, *passthrough_columns):
        return facts_df.selectExpr(
            *passthrough_columns,
            "string(raise_error('the envelope output is down')) AS body",
        )

    for batch_index in range(2):
        append_input_batch(data_dir, odd_rows, batch_index)
        with monkeypatch.context() as patch:
            if batch_index == 0:
                patch.setattr(consumers, "encode_envelopes", failing_encoder)
            assert not PLANS["capture_facts_stream"](
                spark, data_dir, str(tmp_path)
            ).isEmpty()
        assert Table(spark, facts_dir, "envelopes").exists == (batch_index == 1)

    forwarded_df = spark.read.parquet(f"{facts_dir}/envelopes")
    assert list(json.loads(forwarded_df.first().body)) == [
        "EventType",
        "Timestamp",
        "Data",
    ]
    decoded_df = parse_typed_events(
        forwarded_df.selectExpr(
            "body", "0 AS partition_id", "message_id AS sequence_number"
        )
    )
    for event_type in FACT_TYPES:
        columns = ["event_timestamp", *get_fact_column_mapping(event_type)]
        assert_rows_equal(
            decoded_df.where(f"event_type = '{event_type}'").selectExpr(
                "sequence_number AS message_id", *columns
            ),
            spark.read.parquet(f"{facts_dir}/{event_type}").select(
                "message_id", *columns
            ),
        )
    assert_rows_equal(
        Table(spark, facts_dir, "dead_letters").read().drop("body"),
        run_duckdb_query(data_dir, get_reference_sql("capture_rejections")),
    )


def test_orders_flow_end_to_end_from_bus_through_event_log_to_gold(
    spark, odd_data, tmp_path
):
    facts_df = PLANS["capture_facts_stream"](spark, odd_data, str(tmp_path))
    kafka_records_df = (
        Table(spark, tmp_path, "facts/envelopes")
        .read()
        .selectExpr(
            "binary(body) AS value",
            "0 AS partition",
            "bigint(substr(message_id, 9)) AS offset",
            "now() AS timestamp",
        )
    )
    from_kafka(kafka_records_df).write.parquet(f"{tmp_path}/log/hub_messages.parquet")
    ingested_df = PLANS["hub_to_bronze_stream"](spark, f"{tmp_path}/log", str(tmp_path))
    refresh_lakehouse(
        spark, to_bronze(ingested_df), f"{tmp_path}/silver", f"{tmp_path}/gold"
    )
    order_count = (
        facts_df.where("event_type = 'OrderEvent'")
        .select("order_id", "event_timestamp")
        .distinct()
        .count()
    )
    statuses_df = Table(spark, tmp_path, "gold/order_status").read()
    assert to_sorted_tuples(statuses_df.select("status", "order_count")) == [
        ("Created", order_count)
    ]


def test_late_delete_resets_creation_time_of_replicated_product(spark, tmp_path):
    def make_change(change_id, change_type):
        return {
            "change_id": change_id,
            "product_id": "p",
            "change_type": change_type,
            "changed_at": minute(change_id),
        }

    for rows in (
        [make_change(1, "Updated"), make_change(2, "Created")],
        [make_change(3, "Updated"), make_change(5, "Updated")],
        [make_change(6, "Updated")],
        [make_change(4, "Deleted")],
    ):
        append_raw_file(tmp_path, "product_changes", rows)
        changes_df = stream_raw(spark, str(tmp_path), "product_changes")
        run_to_end(
            consumers.start_replica(changes_df, f"{tmp_path}/out", interval=None)
        )
    assert to_sorted_tuples(consumers.read_replica(spark, f"{tmp_path}/out")) == [
        ("p", None, None, None, minute(5), minute(6))
    ]
    append_raw_file(tmp_path, "product_changes", [make_change(7, "Deleted")])
    run_to_end(consumers.start_replica(changes_df, f"{tmp_path}/out", interval=None))
    assert spark.read.parquet(f"{tmp_path}/out/replica").isEmpty()


def test_cart_alert_fires_after_timeout_and_is_retracted_by_late_order(spark, tmp_path):
    def run_and_get_alert_ids(additions=(), orders=(), views=()):
        append_raw_file(
            tmp_path,
            "behaviour_events",
            [
                *(
                    {
                        "event_id": event_id,
                        "event_time": minute(event_minute),
                        "customer_id": customer_id,
                        "event_type": "AddToCart",
                    }
                    for event_id, customer_id, event_minute in additions
                ),
                *(
                    {
                        "event_time": minute(event_minute),
                        "received_at": minute(received_minute),
                        "event_type": "View",
                    }
                    for event_minute, received_minute in views
                ),
            ],
        )
        append_raw_file(
            tmp_path,
            "placed_orders",
            [
                {"customer_id": customer_id, "created_at": minute(order_minute)}
                for customer_id, order_minute in orders
            ],
        )
        alerts = CartAlerts(spark, f"{tmp_path}/out")
        streams = [
            stream_raw(spark, str(tmp_path), table)
            for table in ("behaviour_events", "placed_orders")
        ]
        run_to_end(alerts.start(*streams, interval=None))
        return [row[0] for row in to_sorted_tuples(alerts.read())]

    assert run_and_get_alert_ids(additions=[(1, "ann", -20), (2, "bob", -10)]) == []
    assert run_and_get_alert_ids(views=[(300, -9)], orders=[("dee", 300)]) == []
    assert run_and_get_alert_ids(additions=[(3, "cy", 10)]) == [1]
    assert run_and_get_alert_ids(orders=[("bob", 20)], views=[(5000, 5000)]) == [1, 3]
    assert run_and_get_alert_ids(
        additions=[(4, "bob", 0), (5, "bob", 21), (6, "eve", 5000)],
        orders=[("ann", 10)],
    ) == [3, 5]
    alerts = CartAlerts(spark, f"{tmp_path}/out")
    alerts.finish()
    assert [row[0] for row in to_sorted_tuples(alerts.read())] == [3, 5, 6]
    assert run_and_get_alert_ids(orders=[("eve", 5030)]) == [3, 5]


def test_cart_alerts_match_reference_across_months_with_late_events(
    spark, odd_rows, tmp_path
):
    for table, time_column in (
        ("behaviour_events", "event_time"),
        ("placed_orders", "created_at"),
    ):
        sorted_rows = sorted(odd_rows[table], key=lambda row: row[time_column])
        batches = [[] for _ in range(8)]
        for index, row in enumerate(sorted_rows):
            batches[
                6 * index // len(sorted_rows) + (2 if index % 5 == 0 else 0)
            ].append(row)
        for batch in batches:
            append_raw_file(tmp_path, table, batch)
    alerts = CartAlerts(spark, f"{tmp_path}/out")
    events_df, orders_df = (
        stream_raw(spark, str(tmp_path), table, files_per_trigger=1)
        for table in ("behaviour_events", "placed_orders")
    )
    run_to_end(alerts.start(events_df, orders_df, interval=None))
    alerts.finish()
    assert_rows_equal(
        alerts.read(),
        run_duckdb_query(tmp_path, get_reference_sql("abandoned_cart_alerts_stream")),
    )


def test_running_sales_monitor_serves_last_15_minutes(spark, tmp_path):
    def append_sales(*minutes):
        append_raw_file(
            tmp_path,
            "bronze_events",
            [
                {
                    "event_type": "OrderCreated",
                    "event_timestamp": minute(event_minute),
                    "data": {"total_amount": Decimal(10)},
                }
                for event_minute in minutes
            ],
        )

    append_sales(4.9, 5, 19.5)
    bronze_df = stream_raw(spark, str(tmp_path), "bronze_events")
    query = monitors.start_sales_per_minute(
        bronze_df, f"{tmp_path}/out", interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_sales(5.5, 20)
        query.processAllAvailable()
    finally:
        query.stop()
    recent_sales_df = monitors.read_recent_sales(spark, f"{tmp_path}/out", minute(20))
    assert to_sorted_tuples(recent_sales_df) == [
        (minute(5), 20, 2, 10.0),
        (minute(19), 10, 1, 10.0),
    ]


def test_funnel_drops_only_events_older_than_watermark(spark, tmp_path):
    append_raw_file(tmp_path, "placed_orders", [])
    for views in ([(1, 15)], [(2, 6000)], [(3, 6000), (2, 6000)], [(4, 15), (5, 5999)]):
        append_raw_file(
            tmp_path,
            "behaviour_events",
            [
                {
                    "event_id": event_id,
                    "event_time": minute(event_minute),
                    "event_type": "View",
                }
                for event_id, event_minute in views
            ],
        )
        streams = [
            stream_raw(spark, str(tmp_path), table)
            for table in ("behaviour_events", "placed_orders")
        ]
        run_to_end(
            monitors.start_funnel(
                *streams, f"{tmp_path}/out", interval=None, horizon="1 day"
            )
        )
    assert to_sorted_tuples(
        monitors.read_monitor(spark, f"{tmp_path}/out").select(
            "window_end", "event_count"
        )
    ) == [
        (minute(first_window_end) + window_index * timedelta(minutes=15), count)
        for first_window_end, count in ((15, 1), (6000, 3))
        for window_index in range(4)
    ]


def test_starting_stream_does_not_modify_session_config(spark, odd_data):
    original_conf = spark.conf.getAll
    PLANS["sales_per_minute_stream"](spark, odd_data)
    assert spark.conf.getAll == original_conf
