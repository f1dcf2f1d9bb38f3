"""Example-based tests for the business rules and for options that the default plan arguments do not cover."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.helpers import (
    PLANS,
    assert_rows_equal,
    run_duckdb_query,
    minute,
    make_raw_df,
    get_reference_sql,
    to_sorted_tuples,
)
from tillhouse.operators import (
    carts,
    catalog,
    customers,
    keyed,
    orders,
    payments,
    reservations,
    silver,
    stock,
)
from tillhouse.operators.ranking import paginate, top_n_per_key
from tillhouse.sources.readers import read_raw, create_local_dataframe


def order(spark, *lines):
    # The customer details are synthetic.
    return make_raw_df(
        spark,
        "placed_orders",
        [
            {
                "order_id": "o",
                "customer_id": "c",
                "customer_email": "ada@example.test",
                "customer_name": "Ada Example",
                "items": [
                    {
                        "product_id": product_id,
                        "unit_price": Decimal(price),
                        "quantity": quantity,
                    }
                    for product_id, price, quantity in lines
                ],
                "total_amount": Decimal(0),
                "created_at": minute(0),
            }
        ],
    )


def order_events(spark, *events):
    return make_raw_df(
        spark,
        "order_events",
        [
            {"event_id": event_id, "order_id": "o", "occurred_at": minute(1), **event}
            for event_id, event in enumerate(events)
        ],
    )


def warehouse(spark, **stock_levels):
    return make_raw_df(
        spark,
        "inventory_items",
        [
            {
                "product_id": product_id,
                "product_name": product_id,
                "quantity_on_hand": on_hand,
                "quantity_reserved": reserved,
                "reorder_level": 10,
            }
            for product_id, (on_hand, reserved) in stock_levels.items()
        ],
    )


def cart(spark, *events):
    return carts.cart_lines(
        make_raw_df(
            spark,
            "behaviour_events",
            [
                {
                    "event_id": event_id,
                    "event_time": minute(0),
                    "customer_id": "c",
                    "event_type": event_type,
                    "product_id": product_id,
                    "product_name": product_id,
                    "price": Decimal(price),
                    "quantity": quantity,
                }
                for event_id, (event_type, product_id, price, quantity) in enumerate(
                    events
                )
            ],
        )
    )


@pytest.mark.parametrize(
    ("lines", "edits", "expected"),
    [
        ([("a", 10, 2), ("b", 15, 3), ("c", 5, 1)], [], (3, 6, 70)),
        ([("a", 10, 2), ("a", 99, 3)], [], (1, 5, 50)),
        (
            [("a", 10, 2), ("b", 15, 1)],
            [{"event_type": "ItemRemoved", "product_id": "a"}],
            (1, 1, 15),
        ),
    ],
)
def test_order_totals(spark, lines, edits, expected):
    totals_df = orders.totals_after_edits(
        order(spark, *lines), order_events(spark, *edits)
    )
    assert to_sorted_tuples(
        totals_df.select("line_count", "total_units", "items_total")
    ) == [expected]


@pytest.mark.parametrize(
    ("status", "expected"),
    [
        ("Pending", ("Cancelled", "No stock")),
        ("Confirmed", ("Cancelled", "No stock")),
        ("Shipped", ("Shipped", None)),
        ("Delivered", ("Delivered", None)),
        ("Cancelled", ("Cancelled", None)),
    ],
)
def test_failed_reservation_cancels_only_pending_or_confirmed_orders(
    spark, status, expected
):
    events_df = order_events(
        spark,
        {"event_type": "StatusChanged", "new_status": status},
        {"event_type": "PaymentProcessed"},
        {"event_type": "ReservationFailed", "reason": "No stock"},
        {"event_type": "ReservationFailed", "reason": "Too late"},
    )
    assert to_sorted_tuples(
        orders.order_states(order(spark), events_df).select(
            "status", "cancellation_reason"
        )
    ) == [expected]


def test_order_uses_catalog_price_and_failed_line_rolls_back_earlier_lines(spark):
    products_df = make_raw_df(
        spark,
        "products",
        [
            {
                "product_id": product_id,
                "name": product_id,
                "price": Decimal("99.99"),
                "stock_quantity": quantity,
                "is_active": True,
            }
            for product_id, quantity in (("a", 10), ("b", 5))
        ],
    )
    assert orders.price_orders(
        order(spark, ("a", 1, 2)), products_df
    ).first().total_amount == Decimal("199.98")
    outcomes_df = reservations.catalog_stock_outcomes(
        order(spark, ("a", 1, 5), ("b", 1, 10), ("x", 1, 1)), products_df
    )
    assert to_sorted_tuples(
        outcomes_df.select("line_number", "outcome", "failure_reason")
    ) == [
        (1, "rolled_back", None),
        (2, "failed", "insufficient"),
        (3, "skipped", None),
    ]


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ([("ample", 1, 10)], ("reserved", None, None, minute(30))),
        ([("ample", 1, 10), ("scarce", 1, 10)], ("insufficient", 2, "scarce", None)),
        ([("scarce", 1, 3), ("scarce", 1, 3)], ("insufficient", 2, "scarce", None)),
        ([("unknown", 1, 1), ("ample", 1, 0)], ("invalid", None, None, None)),
    ],
)
def test_reservations_are_atomic(spark, lines, expected):
    decision_df = reservations.check_reservations(
        order(spark, *lines), warehouse(spark, ample=(100, 0), scarce=(5, 0))
    )
    assert to_sorted_tuples(decision_df.drop("order_id")) == [expected]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [("Fulfil", (90, 10)), ("Release", (100, 10)), ("Reserve", (100, 30))],
)
def test_stock_movement_updates_balances(spark, kind, expected):
    movements_df = make_raw_df(
        spark,
        "stock_movements",
        [
            {
                "movement_id": 1,
                "product_id": "a",
                "kind": kind,
                "moved_at": minute(0),
                "quantity": 10,
            }
        ],
    )
    ledger_df = stock.stock_ledger(movements_df, warehouse(spark, a=(100, 20)))
    assert to_sorted_tuples(ledger_df.select("on_hand", "reserved")) == [expected]


def test_stock_filters(spark):
    inventory_df = warehouse(
        spark, Éclair=(15, 10), Kettle=(0, 0), Lantern=(40, 0), Reserved=(3, 3)
    )

    def get_names(**filters):
        return [
            row[0]
            for row in to_sorted_tuples(stock.stock_status(inventory_df, **filters))
        ]

    assert [get_names(level=level) for level in stock.STOCK_LEVELS] == [
        ["Éclair"],
        ["Kettle"],
        ["Lantern"],
    ]
    assert (get_names(name="éCL"), get_names(name="%"), len(get_names(name=" "))) == (
        ["Éclair"],
        [],
        4,
    )
    with pytest.raises(ValueError, match="level"):
        get_names(level="high")


def test_cart_totals_with_tax(spark):
    lines_df = cart(
        spark,
        ("AddToCart", "a", "10.50", 2),
        ("AddToCart", "b", "15.75", 3),
        ("AddToCart", "c", "5.25", 4),
    )
    totals_df = carts.cart_totals(lines_df).select(
        "total_units", "subtotal", "tax", "total_with_tax"
    )
    assert to_sorted_tuples(totals_df) == [
        (9, Decimal("89.25"), Decimal("7.14"), Decimal("96.39"))
    ]


def test_cart_line_keeps_first_price_and_set_quantity_requires_existing_line(spark):
    lines_df = cart(
        spark,
        ("AddToCart", "old", 1, 1),
        ("Purchase", "other", 1, 1),
        ("SetQuantity", "a", 0, 9),
        ("AddToCart", "a", 10, 2),
        ("AddToCart", "a", 12, 3),
        ("AddToCart", "b", 20, 1),
        ("RemoveItem", "b", 0, 0),
        ("AddToCart", "b", 21, 1),
        ("SetQuantity", "b", 0, 7),
        ("AddToCart", "b", 22, 1),
    )
    assert to_sorted_tuples(lines_df.select("product_id", "price", "quantity")) == [
        ("a", 10, 5),
        ("b", 21, 8),
    ]


def test_checkout_builds_one_request_for_large_cart_and_rejects_quantity_overflow(
    spark,
):
    lines_df = spark.range(100_002).selectExpr(
        "if(id = 0, 'greedy', 'busy') AS customer_id",
        "format_string('%08d-0000-4000-8000-000000000000', id) AS product_id",
        "'Pan' AS product_name",
        "1.00 AS price",
        "if(id = 0, 2147483648L, 1L) AS quantity",
    )
    requests_df = carts.checkout_requests(lines_df).selectExpr(
        "customer_id", "array_size(items)", "refusal"
    )
    assert to_sorted_tuples(requests_df) == [
        ("busy", 100_001, None),
        ("greedy", None, "quantity_too_large"),
    ]


@pytest.mark.parametrize("keys", [[], ["parity"]])
def test_top_n_per_key_supports_large_n(spark, keys):
    top_df = top_n_per_key(
        spark.range(30_000).selectExpr("id", "id % 2 AS parity"), keys, "id DESC", 5000
    )
    num_groups = len(keys) + 1
    expected = [
        (29_999 - index, index // num_groups + 1) for index in range(5000 * num_groups)
    ]
    assert to_sorted_tuples(top_df.select("id", "position")) == sorted(expected)


def test_payment_rejects_invalid_transitions_and_is_refunded_once(spark):
    steps = [
        ("Refund", "early"),
        ("Create", None),
        ("Complete", None),
        ("Refund", "early"),
        ("Process", None),
        ("Complete", None),
        ("Fail", "late"),
        ("Refund", " "),
        ("Refund", "FRAUD"),
        ("Refund", "again"),
    ]
    events_df = make_raw_df(
        spark,
        "payment_events",
        [
            {
                "event_id": event_id,
                "payment_id": "p",
                "action": action,
                "occurred_at": minute(0),
                "amount": Decimal(5),
                "gateway_id": "g",
                "reason": reason,
            }
            for event_id, (action, reason) in enumerate(steps)
        ],
    )
    assert to_sorted_tuples(
        payments.payment_states(events_df).select("status", "refused_steps")
    ) == [("Refunded", 6)]
    assert to_sorted_tuples(
        payments.refund_decisions(events_df).select(
            "event_id", "decision", "reason_class"
        )
    ) == [
        (0, "not_found", None),
        (3, "no_gateway_id", None),
        (7, "no_reason", None),
        (8, "refunded", "fraudulent"),
        (9, "not_completed", None),
    ]


@pytest.mark.parametrize(
    ("flags", "default"),
    [((False, False), "0"), ((False, True), "1"), ((True, None), "0")],
)
def test_first_address_is_default_unless_another_is_flagged(spark, flags, default):
    # The customer and address details are synthetic.
    address_fields = dict.fromkeys(
        ["street", "city", "state", "postal_code", "country"], "Test"
    )
    requests = [
        {
            "action": "Register",
            "email": "ada@example.test",
            "first_name": "Ada",
            "last_name": "Example",
        }
    ] + [
        {
            "action": "AddAddress",
            "address": {
                "address_id": str(address_id),
                "is_default": is_default,
                **address_fields,
            },
        }
        for address_id, is_default in enumerate(flags)
    ]
    profile = customers.customer_profiles(
        make_raw_df(
            spark,
            "customer_requests",
            [
                {
                    "request_id": request_id,
                    "customer_id": "c",
                    "requested_at": minute(0),
                    **request,
                }
                for request_id, request in enumerate(requests)
            ],
        )
    ).first()
    assert (profile.address_count, profile.default_address_id) == (2, default)


@pytest.mark.parametrize(
    ("rows", "page", "size", "positions", "counts"),
    [
        (15, 2, 5, range(6, 11), (15, 3, True, True)),
        (15, 2, 10, range(11, 16), (15, 2, True, False)),
        (15, 3, 10, [], None),
        (2050, 21, 100, range(2001, 2051), (2050, 21, True, False)),
    ],
)
def test_pagination(harsh_spark, rows, page, size, positions, counts):
    page_df = paginate(harsh_spark.range(rows), ["-id"], page, size)
    assert to_sorted_tuples(page_df) == [
        (position, rows - position, *counts) for position in positions
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        {"page": 0},
        {"page_size": 0},
        {"page_size": 101},
        {"start": minute(1), "end": minute(0)},
    ],
)
def test_search_orders_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        orders.search_orders(
            order(spark), make_raw_df(spark, "order_events", []), **arguments
        )


def test_search_filters_are_optional_and_safe_from_sql_injection(
    spark, odd_rows, odd_data
):
    products_df = read_raw(spark, odd_data, "products")
    unfiltered_df = catalog.search_products(products_df, pattern=" ", category="")
    assert unfiltered_df.first().total_count == sum(
        row["is_active"] for row in odd_rows["products"]
    )
    assert catalog.search_products(products_df, category="' OR true --").isEmpty()
    customer_orders_df = PLANS["search_orders"](
        spark, odd_data, customer_id="customer-0", status=None, start=None, end=None
    )
    assert customer_orders_df.first().total_count == len(
        {
            row["order_id"]
            for row in odd_rows["placed_orders"]
            if row["customer_id"] == "customer-0"
        }
    )


def test_lookups_by_key(spark):
    people_df = create_local_dataframe(
        spark, [("Ann", 1), ("Ann", 2), ("bob", 3), (None, 4)], "name string, value int"
    )
    keys_df = create_local_dataframe(
        spark, [("Ann",), ("Ann",), ("BOB",), (None,)], "name string"
    )
    assert to_sorted_tuples(keyed.lookup_by_keys(people_df, keys_df, "name")) == [
        ("Ann", 1),
        ("Ann", 2),
    ]
    assert (
        keyed.lookup_by_keys(people_df, keys_df, "name", ignore_case=True).count() == 3
    )
    assert to_sorted_tuples(keyed.find_missing_keys(people_df, keys_df, "name")) == [
        (None,),
        ("BOB",),
    ]
    assert to_sorted_tuples(silver.row_counts({"people": people_df}, ["name"])) == [
        ("people", None, 1),
        ("people", "Ann", 2),
        ("people", "bob", 1),
    ]


def test_one_month_period_summary_matches_monthly_summary(spark, odd_data):
    month_start = date(2026, 3, 1)
    summary_df = PLANS["period_summary"](
        spark, odd_data, start=month_start, end=month_start + timedelta(days=30)
    )
    monthly_sql = get_reference_sql("new_vs_returning")
    assert_rows_equal(
        summary_df,
        run_duckdb_query(
            odd_data,
            f"SELECT * EXCLUDE month_start FROM ({monthly_sql}) WHERE month_start = '{month_start}'",
        ),
    )


def test_customer_page_matches_slice_of_full_list(spark, odd_data):
    all_rows = to_sorted_tuples(PLANS["list_customers"](spark, odd_data, page_size=2))
    assert (
        to_sorted_tuples(PLANS["list_customers"](spark, odd_data, page_size=2, page=2))
        == all_rows[2:4]
        != []
    )
    assert PLANS["list_customers"](spark, odd_data, page_size=500, page=2).isEmpty()


def test_apply_changes_upserts_or_deletes_using_latest_change_per_key(spark):
    snapshot_df = create_local_dataframe(
        spark,
        [("kept", 1), ("replaced", 1), ("deleted", 1), (None, 1)],
        "key string, value int",
    )
    changes_df = create_local_dataframe(
        spark,
        [
            ("replaced", None, 1),
            ("replaced", 2, 2),
            ("deleted", 2, 3),
            ("deleted", None, 4),
            ("new", 3, 5),
            (None, 4, 6),
        ],
        "key string, value int, turn int",
    )
    merged_df = keyed.apply_changes(
        snapshot_df,
        changes_df,
        ["key"],
        newest_first="turn DESC",
        is_delete="value IS NULL",
    )
    assert to_sorted_tuples(merged_df) == [
        (None, 4),
        ("kept", 1),
        ("new", 3),
        ("replaced", 2),
    ]
