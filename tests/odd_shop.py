"""Generate a small shop dataset of edge cases: nulls, ties, duplicates, boundary values and malformed messages.

All people, contact details and corrupted texts here are synthetic test data.
"""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from tillhouse.functions.text import EMPTY_GUID

BLANKS = [None, "", " \t", "  ", "\u0085"]
PRODUCTS = [f"{index:08x}-aaaa-4bbb-8ccc-0123456789ab" for index in range(12)] + [
    "sku-1",
    "É",
    "😀",
    "～",
    " ",
]
CUSTOMERS = [f"customer-{index}" for index in range(40)] + ["", EMPTY_GUID]
ORDERS = [f"{index:08X}-0000-4000-8000-00000000000F" for index in range(150)] + [
    " ",
    EMPTY_GUID,
]

# Cutoff timestamps used by business rules and reports, and offsets matching the rules' intervals.
_BOUNDARY_TIMES = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        (2025, 11, 1),
        (2025, 12, 31),
        (2026, 1, 1),
        (2026, 2, 1),
        (2026, 2, 15),
        (2026, 3, 1),
        (2026, 3, 24),
        (2026, 3, 25),
        (2026, 3, 31, 19),
        (2026, 3, 31, 19, 30),
        (2026, 3, 31, 20),
    ]
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, -15, 30, -30, 60, -60, -7 * 24 * 60)
]


class _RandomValueGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, typical_value, *edge_cases):
        return (
            self.choice(edge_cases or [None]) if self.random() < 0.12 else typical_value
        )

    def hot(self, keys):
        return keys[0] if self.random() < 1 / 3 else self.choice(keys)

    def time(self):
        return (
            self.choice(_BOUNDARY_TIMES)
            + self.choice(_TIME_OFFSETS)
            + timedelta(microseconds=self.pick(-1, 0, 0, 1))
        )

    def money(self):
        typical_value = Decimal(
            self.pick("0.01", "5.00", "10.05", "19.99", "80.00", "100.00")
        )
        return self.mostly(
            typical_value,
            None,
            Decimal("0.00"),
            Decimal("-19.99"),
            Decimal("9999999999.99"),
        )

    def units(self):
        return self.mostly(self.randint(1, 6), None, 0, -3)

    def text(self, *typical_values):
        return self.mostly(self.choice(typical_values), *BLANKS)


def generate_raw_tables(seed: int) -> dict[str, list[dict]]:
    """Return shuffled rows for every raw table. Log tables include duplicate rows."""
    rng = _RandomValueGenerator(seed)
    log_tables = {
        "behaviour_events": [_make_behaviour_event(rng, index) for index in range(700)],
        "hub_messages": [_make_hub_message(rng, index) for index in range(250)],
        "bus_messages": [_make_bus_message(rng, index) for index in range(250)],
        "placed_orders": [_make_order(rng, order_id) for order_id in ORDERS],
        "order_events": [_make_order_event(rng, index) for index in range(900)],
        "payment_events": [
            event for index in range(90) for event in _make_payment_events(rng, index)
        ],
        "product_changes": [_make_product_change(rng, index) for index in range(160)],
        "stock_movements": [_make_stock_movement(rng, index) for index in range(600)],
        "customer_requests": [
            _make_customer_request(rng, index) for index in range(500)
        ],
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 10)
        for name, rows in log_tables.items()
    }
    tables["bronze_events"] = [_make_bronze_event(rng, index) for index in range(900)]
    tables["products"] = [
        _make_product(rng, product_id) for product_id in PRODUCTS[:9] + PRODUCTS[11:]
    ]
    tables["inventory_items"] = [
        _make_inventory_item(rng, product_id)
        for product_id in PRODUCTS[:8] + PRODUCTS[10:]
    ]
    tables["export_requests"] = [
        {
            "request_id": index,
            "customer_id": customer_id,
            "requested_at": _BOUNDARY_TIMES[0],
        }
        for index, customer_id in enumerate([*CUSTOMERS[::4], CUSTOMERS[0], "stranger"])
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_behaviour_event(rng, index):
    event_types = (
        ["View"] * 8 + ["AddToCart"] * 10 + ["SetQuantity"] * 4 + ["RemoveItem"] * 2
    )
    event_time = rng.time()
    return {
        "event_id": index,
        "event_time": event_time,
        "received_at": event_time,
        "customer_id": rng.hot(CUSTOMERS),
        "session_id": rng.text("s1", "s2"),
        "event_type": rng.mostly(
            rng.choice(event_types), "Purchase", "ClearCart", "Abandon", "view"
        ),
        "product_id": rng.mostly(rng.hot(PRODUCTS)),
        "product_name": rng.text("Kettle", "kettle "),
        "category": rng.text("Cookware", "Garden"),
        "source": rng.text("Search", "Email", "Unattributed"),
        "price": rng.money(),
        "quantity": rng.units(),
    }


def _make_bronze_event(rng, index):
    data = {
        "order_id": rng.mostly(rng.hot(ORDERS)),
        "customer_id": rng.mostly(rng.hot(CUSTOMERS)),
        "total_amount": rng.money(),
        "tax_amount": rng.money(),
        "item_count": rng.units(),
        "status": rng.text(
            "Created", "Completed", "Delivered", "succeeded", "completed", "Refunded"
        ),
        "region": rng.text("North", "South"),
        "payment_id": rng.mostly(f"payment-{rng.randrange(30)}"),
        "amount": rng.money(),
        "payment_method": rng.text("USD", "Card"),
        "product_id": rng.mostly(rng.hot(PRODUCTS)),
        "name": rng.text("Kettle", "Lantern", "Éclair", "😀"),
        "category": rng.text("Cookware", "cookware"),
        "price": rng.money(),
        "quantity_change": rng.mostly(rng.units(), -(2**31)),
        "quantity_after": rng.units(),
        "event_type": rng.text("Reserved", "Reserved", "Released", "Created"),
    }
    event_types = (
        "OrderEvent",
        "PaymentEvent",
        "ProductEvent",
        "InventoryEvent",
        "OrderCreated",
    )
    return {
        "event_id": index,
        "event_type": rng.mostly(
            rng.choice(event_types), None, "orderevent", "PaymentEvent "
        ),
        "event_timestamp": rng.mostly(rng.time()),
        "data": rng.mostly(data),
        "event_processed_utc_time": rng.time(),
        "partition_id": rng.randrange(4),
        "event_enqueued_utc_time": rng.choice(_BOUNDARY_TIMES),
    }


def _make_json_time(rng):
    naive_timestamp = rng.time().replace(tzinfo=None).isoformat(timespec="microseconds")
    valid_timestamp = naive_timestamp + rng.pick("Z", "9Z", "+02:00", "-09:30", "")
    return rng.mostly(
        valid_timestamp,
        None,
        "soon",
        "now",
        "2026",
        "2026-13-41T25:00:00Z",
        "2026-02-30T10:00:00Z",
        20260301,
    )


def _make_json_money(rng):
    return rng.mostly(rng.pick(19.99, "5.50", 100, -0.01), None, "n/a", True, [1], 1e30)


def _make_json_quantity(rng):
    return rng.mostly(rng.pick(1, 2, "3", -4), None, "n/a", 2.5, 2**31, -(2**31))


def _make_message_body(rng, document):
    body = json.dumps(
        document, indent=rng.pick(None, 1), ensure_ascii=rng.pick(True, False)
    )
    malformed_bodies = (
        body[:-1],
        body + " and more",
        f"{body},{body}",
        body + "]",
        f"[{body}]",
        body.replace('"', "'"),
    )
    return rng.mostly(body, None, "", "null", "7", *malformed_bodies)


def _make_hub_message(rng, index):
    data = {
        "OrderId": rng.text(*ORDERS[:9]),
        "CustomerId": rng.text(*CUSTOMERS),
        "PaymentId": rng.text("p1", "p2"),
        "ProductId": rng.text(*PRODUCTS),
        "Status": rng.text("Created", 'say "hi"\n'),
        "Name": rng.text("Éclair"),
        "PaymentMethod": "USD",
        "Category": rng.text("Cookware"),
        "EventType": "Reserved",
        "orderId": "ignored",
        **{name: _make_json_money(rng) for name in ("TotalAmount", "Amount", "Price")},
        **{
            name: _make_json_quantity(rng)
            for name in ("ItemCount", "QuantityChange", "QuantityAfter")
        },
    }
    edge_case_types = (
        None,
        "",
        7,
        "007",
        " ",
        "a/b=c%41",
        "Ünï",
        "x" * 300,
        "_unusual",
        "__HIVE_DEFAULT_PARTITION__",
    )
    event_type = rng.pick(
        "OrderEvent",
        "PaymentEvent",
        "ProductEvent",
        "InventoryEvent",
        rng.choice(edge_case_types),
    )
    envelope = {
        rng.mostly("EventType", "eventType"): event_type,
        "Timestamp": _make_json_time(rng),
        "Data": rng.mostly(data, None, [], "text"),
    }
    return {
        "sequence_number": index // 4,
        "partition_id": index % 4,
        "byte_offset": 100 * index,
        "enqueued_time": rng.time(),
        "body": _make_message_body(rng, envelope),
    }


def _make_bus_message(rng, index):
    item = {
        "productId": rng.choice(PRODUCTS),
        "quantity": _make_json_quantity(rng),
        "unitPrice": _make_json_money(rng),
    }
    payload = {
        "orderId": rng.mostly(rng.choice(ORDERS), None, ORDERS[0] + "\n"),
        "paymentId": rng.text(*ORDERS),
        "productId": rng.text(*PRODUCTS),
        "customerId": rng.text(*CUSTOMERS),
        "userId": "someone",
        "items": rng.mostly([item] * rng.randint(1, 3), None, [], [None]),
        "quantity": _make_json_quantity(rng),
        "currency": rng.text("USD"),
        "status": rng.text("Completed"),
        "name": rng.text("Kettle"),
        **{name: _make_json_money(rng) for name in ("totalAmount", "amount", "price")},
        **{
            name: _make_json_time(rng)
            for name in ("createdAt", "processedAt", "reservedAt")
        },
    }
    envelope = {
        "message": rng.mostly(payload, None, "text", [payload]),
        "orderId": ORDERS[1],
    }
    message_types = (
        "OrderCreated",
        "PaymentProcessed",
        "PaymentFailed",
        "ProductCreated",
        "ProductReserved",
    )
    return {
        "message_id": f"message-{index}",
        "message_type": rng.mostly(rng.choice(message_types), "ordercreated"),
        "sent_at": rng.time(),
        "body": _make_message_body(rng, rng.pick(payload, envelope)),
    }


def _make_order(rng, order_id):
    items = [
        {
            "product_id": rng.hot(PRODUCTS),
            "product_name": "As the client says",
            "unit_price": rng.money(),
            "quantity": rng.pick(1, 2, rng.units()),
        }
        for _ in range(rng.pick(1, 1, 2, 3, 7))
    ]
    return {
        "order_id": order_id,
        "customer_id": rng.mostly(rng.hot(CUSTOMERS), None, "stranger"),
        "customer_email": rng.text(_make_email(rng)),
        "customer_name": rng.text("Ada Example"),
        "items": rng.mostly(items, None, [], [*items, None], [{"quantity": 1}, *items]),
        "total_amount": rng.money() or Decimal(0),
        "created_at": rng.time(),
        "notes": rng.text("Ring twice"),
    }


def _make_order_event(rng, index):
    event_types = ["StatusChanged"] * 4 + [
        "PaymentProcessed",
        "ReservationFailed",
        "ItemAdded",
    ] * 2
    return {
        "event_id": index,
        "order_id": rng.mostly(rng.hot(ORDERS), "unknown"),
        "occurred_at": rng.time(),
        "event_type": rng.pick(
            *event_types,
            "ItemRemoved",
            "PaymentFailed",
            "EmailSent",
            "EmailFailed",
            "statuschanged",
        ),
        "new_status": rng.text(
            "Pending", "Confirmed", "Cancelled", "Lost", *["Delivered"] * 4
        ),
        "product_id": rng.mostly(rng.hot(PRODUCTS)),
        "quantity": rng.units(),
        "unit_price": rng.money(),
        "reason": rng.text("Out of stock", "Inactive"),
        "email_type": rng.text("ORDER_CONFIRMATION"),
        "queued_at": rng.mostly(rng.time()),
    }


def _make_payment_events(rng, index):
    actions = ["Create", "Process", "Complete", "Refund", "Refund"][
        rng.mostly(0, 1) : rng.pick(1, 2, 3, 5, 5)
    ]
    for _ in range(rng.pick(0, 1, 2, 12)):
        extra_action = rng.pick(
            "Create", "Process", "Complete", "Fail", "Cancel", "Refund", "create"
        )
        actions.insert(rng.randint(0, len(actions)), extra_action)
    start_time = rng.time()
    user_id = rng.hot(CUSTOMERS)
    return [
        {
            "event_id": 100 * index + step,
            "payment_id": f"payment-{index}",
            "order_id": rng.choice(ORDERS[-9:]),
            "user_id": user_id,
            "action": action,
            "occurred_at": start_time + timedelta(minutes=30 * (step // 2)),
            "amount": rng.money(),
            "currency": rng.text("USD", "eur", "US", "😀😀😀"),
            "gateway_id": rng.text("g-1"),
            "reason": rng.text(
                "Declined", "DUPLICATE fraud", "Fraudulent use", "Changed my mind"
            ),
        }
        for step, action in enumerate(actions)
    ]


def _make_product(rng, product_id):
    return {
        "product_id": product_id,
        "name": rng.pick("KETTLE", "Pan", "Éclair tin", "😀 lantern", "～ Lantern"),
        "description": rng.text("word " * 3000 + "\nkettle", "A pan"),
        "price": rng.money() or Decimal(0),
        "stock_quantity": rng.randint(0, 8),
        "category": rng.mostly("Cookware", None, "cookware"),
        "image_url": rng.text("pan.png"),
        "is_active": rng.mostly(True, False),
        "created_at": rng.time(),
        "updated_at": rng.time(),
    }


def _make_product_change(rng, index):
    return {
        "change_id": index,
        "product_id": rng.hot(PRODUCTS + [f"new-{i}" for i in range(9)]),
        "change_type": rng.pick(
            "Created", "Updated", "Updated", "Updated", "Deleted", "deleted"
        ),
        "changed_at": rng.time(),
        "name": rng.text("Pan"),
        "price": rng.money(),
        "stock_quantity": rng.units(),
    }


def _make_inventory_item(rng, product_id):
    return {
        "product_id": product_id,
        "product_name": rng.pick("Kettle", "Éclair tin"),
        "quantity_on_hand": rng.pick(0, 3, 10, 11, 14, 40),
        "quantity_reserved": rng.pick(0, 0, 3),
        "reorder_level": rng.pick(0, 10, 11),
        "reorder_quantity": rng.pick(0, 5, 50),
        "last_restocked_at": rng.mostly(rng.time()),
        "created_at": rng.time(),
        "updated_at": rng.time(),
    }


def _make_stock_movement(rng, index):
    kind = rng.pick(
        "Reserve",
        "Reserve",
        "Release",
        "Release",
        "Fulfil",
        "Adjust",
        "Adjust",
        "reserve",
    )
    return {
        "movement_id": index,
        "product_id": rng.hot(PRODUCTS),
        "kind": kind,
        "moved_at": rng.time(),
        "quantity": rng.randint(-12, 8) if kind == "Adjust" else rng.units() or 0,
        "order_id": rng.mostly(rng.hot(ORDERS), None, "unknown"),
        "reason": rng.mostly("Stocktake", *BLANKS, "😀" * 500, "x" * 501),
    }


def _make_email(rng):
    name = f"{rng.pick('zoë', 'ZOË')}{rng.randrange(400)}"
    return rng.mostly(
        f"{name}@example.test",
        f"@{name}",
        f"{name}@",
        f"{name}@@example.test",
        " @ ",
        name,
    )


def _make_customer_request(rng, index):
    action = rng.pick(
        *["Register", "Update", "AddAddress", "AddAddress", "SetDefault"] * 9,
        "Delete",
        "register",
    )
    house_number = rng.randrange(4000)
    address = {
        "address_id": rng.mostly(f"address-{rng.randrange(4)}"),
        "street": rng.mostly(
            f"{house_number} Test Lane",
            " ",
            f"{house_number:é>200}",
            f"{house_number:x>201}",
        ),
        "city": rng.text("Testville"),
        "state": "TS",
        "postal_code": rng.text("12345"),
        "country": "Nowhere",
        "is_default": rng.pick(True, False, False, None),
    }
    phone = rng.pick("+0 555 01{:04}", "055501{:04}").format(rng.randrange(9000))
    return {
        "request_id": index,
        "customer_id": rng.hot(CUSTOMERS),
        "action": action,
        "requested_at": rng.time(),
        "email": rng.mostly(_make_email(rng)) if action == "Register" else None,
        "first_name": rng.text("Ada", "Bo", "😀" * 100),
        "last_name": rng.mostly("Example", " ", "x" * 101),
        "phone_number": rng.mostly(
            phone, None, "555-000-0000", "12345", " " * 30, phone * 2
        ),
        "address": (
            rng.mostly(address) if action in ("AddAddress", "SetDefault") else None
        ),
    }
