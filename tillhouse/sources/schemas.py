"""Explicit schemas for the raw tables and event payloads. Schema inference is never used."""

from tillhouse.functions.money import MONEY_TYPE

# Payload fields for each analytics event type. The corresponding JSON keys are PascalCase.
EVENT_FIELDS = {
    "OrderEvent": {
        "order_id": "string",
        "customer_id": "string",
        "total_amount": MONEY_TYPE,
        "status": "string",
        "item_count": "int",
    },
    "PaymentEvent": {
        "payment_id": "string",
        "order_id": "string",
        "amount": MONEY_TYPE,
        "status": "string",
        "payment_method": "string",
    },
    "ProductEvent": {
        "product_id": "string",
        "name": "string",
        "category": "string",
        "price": MONEY_TYPE,
        "event_type": "string",
    },
    "InventoryEvent": {
        "product_id": "string",
        "order_id": "string",
        "quantity_change": "int",
        "quantity_after": "int",
        "event_type": "string",
    },
    "OrderCreated": {
        "order_id": "string",
        "customer_id": "string",
        "total_amount": MONEY_TYPE,
        "tax_amount": MONEY_TYPE,
        "item_count": "int",
        "payment_method": "string",
        "region": "string",
    },
}
FACT_TYPES = ("OrderEvent", "PaymentEvent", "ProductEvent", "InventoryEvent")
SALES_TYPE = "OrderCreated"

# The required ID field of each event type.
EVENT_ID_FIELDS = {
    event_type: next(iter(fields)) for event_type, fields in EVENT_FIELDS.items()
}

# Bronze stores the union of all event types' fields in a single struct.
BRONZE_FIELDS = {
    name: data_type
    for fields in EVENT_FIELDS.values()
    for name, data_type in fields.items()
}
_BRONZE_DATA_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in BRONZE_FIELDS.items()
)

RAW_SCHEMAS = {
    "behaviour_events": f"""
        event_id bigint, event_time timestamp, received_at timestamp, customer_id string, session_id string,
        event_type string, product_id string, product_name string, category string, source string,
        price {MONEY_TYPE}, quantity int""",
    "bronze_events": f"""
        event_id bigint, event_type string, event_timestamp timestamp, data struct<{_BRONZE_DATA_DDL}>,
        event_processed_utc_time timestamp, partition_id bigint, event_enqueued_utc_time timestamp""",
    "hub_messages": """
        sequence_number bigint, partition_id bigint, byte_offset bigint, enqueued_time timestamp, body string""",
    "bus_messages": "message_id string, message_type string, sent_at timestamp, body string",
    "placed_orders": f"""
        order_id string, customer_id string, customer_email string, customer_name string,
        items array<struct<product_id: string, product_name: string, unit_price: {MONEY_TYPE}, quantity: int>>,
        total_amount {MONEY_TYPE}, created_at timestamp, notes string""",
    "order_events": f"""
        event_id bigint, order_id string, event_type string, occurred_at timestamp, new_status string,
        product_id string, quantity int, unit_price {MONEY_TYPE}, reason string, email_type string,
        queued_at timestamp""",
    "payment_events": f"""
        event_id bigint, payment_id string, order_id string, user_id string, action string,
        occurred_at timestamp, amount {MONEY_TYPE}, currency string, gateway_id string, reason string""",
    "products": f"""
        product_id string, name string, description string, price {MONEY_TYPE}, stock_quantity int, category string,
        image_url string, is_active boolean, created_at timestamp, updated_at timestamp""",
    "product_changes": f"""
        change_id bigint, product_id string, change_type string, changed_at timestamp, name string,
        price {MONEY_TYPE}, stock_quantity int""",
    "inventory_items": """
        product_id string, product_name string, quantity_on_hand int, quantity_reserved int, reorder_level int,
        reorder_quantity int, last_restocked_at timestamp, created_at timestamp, updated_at timestamp""",
    "stock_movements": """
        movement_id bigint, product_id string, kind string, moved_at timestamp, quantity int, order_id string,
        reason string""",
    "customer_requests": """
        request_id bigint, customer_id string, action string, requested_at timestamp, email string,
        first_name string, last_name string, phone_number string,
        address struct<address_id: string, street: string, city: string, state: string, postal_code: string,
                       country: string, is_default: boolean, address_type: string>""",
    "export_requests": "request_id bigint, customer_id string, requested_at timestamp",
}
