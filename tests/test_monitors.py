"""Test the streaming monitors' shuffles, state, and handling of duplicate and incomplete rows."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.helpers import PLANS, assert_rows_equal, append_raw_file, minute, settings
from tillhouse.sources.readers import stream_raw
from tillhouse.streaming import monitors
from tillhouse.streaming.runtime import run_to_end

BURST_SIZE = 3000


def make_event(
    event_id, minute_offset, product_id=None, product_name=None, kind="View"
):
    event_time = None if minute_offset is None else minute(minute_offset)
    return {
        "event_id": event_id,
        "event_time": event_time,
        "event_type": kind,
        "product_id": product_id,
        "product_name": product_name,
    }


def order(order_id, minute_offset, customer_id=None, amount=None, items=None):
    created_at = None if minute_offset is None else minute(minute_offset)
    line_items = items and [
        item and dict(zip(("product_id", "unit_price", "quantity"), item))
        for item in items
    ]
    return {
        "order_id": order_id,
        "created_at": created_at,
        "customer_id": customer_id,
        "total_amount": amount,
        "items": line_items,
    }


def expand_to_sliding_windows(*rows):
    """Repeat the rows for each of the four one-hour sliding windows that cover the day's first 15 minutes."""
    return [
        (minute(window_end), *row) for window_end in (15, 30, 45, 60) for row in rows
    ]


def assert_pre_deduplicated_and_shuffled_once(query):
    """Assert one shuffle to deduplicate rows, one for partial aggregates, and no duplicates reaching a state store."""
    assert query._jsq.explainInternal(False).count("Exchange") == 2
    dedup_operators = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert [op.customMetrics["numDroppedDuplicateRows"] for op in dedup_operators] == [
        0
    ]


def get_state_keys(spark, out_dir):
    """Return the state store keys by which a monitor shuffles and stores its aggregates."""
    return spark.read.load(f"{out_dir}/checkpoint", "statestore").select("key.*")


def test_view_burst_is_deduplicated_before_single_row_shuffle(spark, tmp_path):
    views = [
        view
        for i in range(BURST_SIZE)
        for view in (make_event(i, 1, "pan"), make_event(-1, 1, "pot"))
    ]
    append_raw_file(tmp_path, "behaviour_events", views)
    events_stream = stream_raw(spark, str(tmp_path), "behaviour_events")
    query = monitors.start_top_viewed(events_stream, f"{tmp_path}/out", interval=None)
    run_to_end(query)
    assert_pre_deduplicated_and_shuffled_once(query)
    ranking_df = monitors.read_monitor(spark, f"{tmp_path}/out")
    assert_rows_equal(
        ranking_df,
        expand_to_sliding_windows((1, "pan", None, BURST_SIZE), (2, "pot", None, 1)),
    )


def test_views_are_deduplicated_by_event_id_and_time(harsh_spark, tmp_path):
    views = [
        make_event(1, 1, "pan", "Pan"),
        make_event(1, 1, "other", "Other"),
        make_event(1, 2, "pan", "Pan"),
        make_event(2, None, "pan"),
        make_event(None, 3),
        make_event(None, 3),
        make_event(0, 3, "pan", "Pan"),
        make_event(None, 4),
        make_event(3, 15, "", ""),
        make_event(4, 5, "pan"),
    ]
    for batch in ([], views * 3, views[::-1], []):
        append_raw_file(tmp_path, "behaviour_events", batch)
        ranking_df = PLANS["top_viewed_products_stream"](
            harsh_spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_rows_equal(
        ranking_df,
        expand_to_sliding_windows(
            (1, "pan", "Pan", 3),
            (2, None, None, 2),
            (3, "", "", 1),
            (4, "pan", None, 1),
        ),
    )


def test_count_state_is_keyed_by_single_timestamp_and_evicted_by_watermark(
    spark, tmp_path
):
    append_raw_file(
        tmp_path,
        "behaviour_events",
        [make_event(1, 61, "old"), make_event(2, 6061, "new")],
    )
    events_stream = stream_raw(spark, str(tmp_path), "behaviour_events")
    run_to_end(
        monitors.start_top_viewed(
            events_stream, f"{tmp_path}/out", interval=None, horizon="1 day"
        )
    )
    keys_df = get_state_keys(spark, f"{tmp_path}/out")
    assert keys_df.dtypes == [
        ("run", "timestamp"),
        ("product_id", "string"),
        ("product_name", "string"),
    ]
    assert [key.product_id for key in keys_df.collect()] == ["new"]
    assert monitors.read_monitor(spark, f"{tmp_path}/out").count() == 8


def test_windows_are_start_exclusive_and_end_inclusive_across_the_epoch(
    spark, tmp_path
):
    slide = timedelta(minutes=15)
    epsilon = timedelta(microseconds=1)
    window_ends = [datetime(1970, 1, 1, tzinfo=UTC) + i * slide for i in range(-12, 16)]
    event_times = [
        end + offset * epsilon for end in window_ends[:-4] for offset in (-1, 0, 1)
    ]
    append_raw_file(
        tmp_path,
        "behaviour_events",
        [make_event(1, 0) | {"event_time": time} for time in event_times],
    )
    counts_df = PLANS["top_viewed_products_stream"](spark, str(tmp_path)).select(
        "window_end", "view_count"
    )
    assert_rows_equal(
        counts_df,
        [
            (end, sum(end - 4 * slide < time <= end for time in event_times))
            for end in window_ends
        ],
    )


def test_order_burst_is_deduplicated_before_single_row_shuffle(spark, tmp_path):
    append_raw_file(
        tmp_path,
        "placed_orders",
        [
            order(order_id, 1, "ann", 6, [("pan", 2, 3)])
            for i in range(BURST_SIZE)
            for order_id in (str(i), "again")
        ],
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        orders_stream = stream_raw(spark, str(tmp_path), "placed_orders")
        query = monitors.start_running_metrics(
            orders_stream, f"{tmp_path}/out", interval=None
        )
        run_to_end(query)
        assert "product_name" not in query._jsq.explainInternal(False)
    assert_pre_deduplicated_and_shuffled_once(query)
    assert_rows_equal(
        monitors.read_monitor(spark, f"{tmp_path}/out"),
        [
            (*key, BURST_SIZE + 1, 6 * (BURST_SIZE + 1))
            for key in (("day", "2026-03-02"), ("customer", "ann"), ("product", "pan"))
        ],
    )


def test_running_totals_count_incomplete_and_duplicate_orders_once(
    harsh_spark, tmp_path
):
    max_amount = Decimal("9999999999999999.99")
    orders = [
        order(
            "a",
            1,
            "ann",
            10,
            [
                ("pan", 2, 1),
                None,
                ("pan", 3, 2),
                (None, 1, 1),
                ("pot", None, 1),
                ("pot", 1, 0),
            ],
        ),
        order("a", 1, "other", 99, [("other", 1, 1)]),
        order("a", 2, "ann", -4, []),
        order("b", None, "", 7),
        order(None, 3, None, max_amount, [("", max_amount, 2)]),
        order("", 3, "bob"),
    ]
    for batch in ([], orders * 3, orders[::-1], []):
        append_raw_file(tmp_path, "placed_orders", batch)
        totals_df = PLANS["running_metrics_stream"](
            harsh_spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_rows_equal(
        totals_df,
        [
            ("day", "2026-03-02", 4, max_amount + 6),
            ("customer", "ann", 2, 6),
            ("customer", "", 1, 7),
            ("customer", "bob", 1, None),
            ("product", "pan", 1, 8),
            ("product", "", 1, 2 * max_amount),
        ],
    )


def test_funnel_shuffles_each_event_once_without_stage_name(spark, tmp_path):
    append_raw_file(
        tmp_path,
        "behaviour_events",
        [make_event(1, 1), make_event(2, 2), make_event(3, 3, kind="AddToCart")]
        * BURST_SIZE,
    )
    append_raw_file(tmp_path, "placed_orders", [order("a", 4)] * BURST_SIZE)
    streams = [
        stream_raw(spark, str(tmp_path), table)
        for table in ("behaviour_events", "placed_orders")
    ]
    query = monitors.start_funnel(*streams, f"{tmp_path}/out", interval=None)
    run_to_end(query)
    assert_pre_deduplicated_and_shuffled_once(query)
    assert get_state_keys(spark, f"{tmp_path}/out").dtypes == [
        ("run", "timestamp"),
        ("stage_order", "int"),
    ]
    funnel_df = monitors.read_monitor(spark, f"{tmp_path}/out")
    assert_rows_equal(
        funnel_df,
        expand_to_sliding_windows(
            ("View", 1, 2), ("AddToCart", 2, 1), ("Purchase", 3, 1)
        ),
    )


def test_funnel_counts_incomplete_and_duplicate_rows_once(harsh_spark, tmp_path):
    events = [
        make_event(1, 1),
        make_event(1, 1, kind="AddToCart"),
        make_event(1, 2, kind="AddToCart"),
        make_event(None, 3),
        make_event(2, None),
        *(make_event(3, 4, kind=kind) for kind in (None, "", "view", "Purchase")),
    ]
    orders = [
        order("1", 1),
        order("1", 2),
        order("", 5),
        order(None, 5),
        order("undated", None),
    ]
    for event_batch, order_batch in (
        ([], []),
        (events * 3, []),
        ([], orders * 3),
        (events[::-1], orders[::-1]),
    ):
        append_raw_file(tmp_path, "behaviour_events", event_batch)
        append_raw_file(tmp_path, "placed_orders", order_batch)
        funnel_df = PLANS["conversion_funnel_stream"](
            harsh_spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_rows_equal(
        funnel_df,
        expand_to_sliding_windows(
            ("View", 1, 2), ("AddToCart", 2, 1), ("Purchase", 3, 4)
        ),
    )
