"""Parsers for service bus messages, with or without a transport envelope."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named, named_without_pushdown, quoted
from tillhouse.functions.json_values import (
    is_object,
    get_field,
    get_field_as,
    build_object_schema,
)
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.sources.envelopes import parse_json_body

# Scalar payload fields for each message type. The corresponding JSON keys are camelCase.
MESSAGE_FIELDS = {
    "OrderCreated": {
        "order_id": "string",
        "customer_id": "string",
        "total_amount": MONEY_TYPE,
        "created_at": "timestamp",
    },
    "PaymentProcessed": {
        "payment_id": "string",
        "order_id": "string",
        "user_id": "string",
        "amount": MONEY_TYPE,
        "currency": "string",
        "status": "string",
        "processed_at": "timestamp",
    },
    "PaymentFailed": {
        "payment_id": "string",
        "order_id": "string",
        "user_id": "string",
        "reason": "string",
        "failed_at": "timestamp",
    },
    "ProductCreated": {
        "product_id": "string",
        "name": "string",
        "price": MONEY_TYPE,
        "stock_quantity": "int",
        "created_at": "timestamp",
    },
    "ProductReserved": {
        "order_id": "string",
        "product_id": "string",
        "quantity": "int",
        "reserved_at": "timestamp",
    },
    "ProductReservationFailed": {
        "order_id": "string",
        "product_id": "string",
        "requested_quantity": "int",
        "failure_reason": "string",
        "failed_at": "timestamp",
    },
}
# Fields of each element in an order's ``items`` array.
ITEM_FIELDS = {"product_id": "string", "quantity": "int", "unit_price": MONEY_TYPE}


def extract_payload(messages: DataFrame) -> DataFrame:
    """Add a ``payload`` variant column from the body's ``message`` field, falling back to the whole body.

    The payload is null unless it is a JSON object.
    """
    unwrapped_expr = f"coalesce({get_field('document', 'message')}, document)"
    payload = named_without_pushdown(payload=f"if({is_object('inner')}, inner, NULL)")
    json_keys = [
        _to_camel_case(name) for fields in MESSAGE_FIELDS.values() for name in fields
    ]
    items_schema = f"array<{build_object_schema(map(_to_camel_case, ITEM_FIELDS))}>"
    schema = build_object_schema(
        json_keys,
        items=items_schema,
        message=build_object_schema(json_keys, items=items_schema),
    )
    return (
        parse_json_body(messages, schema)
        .select("*", *named(inner=unwrapped_expr))
        .select(*messages.columns, payload)
    )


def payload_field_exprs(message_type: str) -> dict[str, str]:
    """Map each field of a message type to the SQL expression that extracts it from the unwrapped ``payload``."""
    return _build_field_exprs("payload", MESSAGE_FIELDS[message_type])


def parse_typed_messages(messages: DataFrame, message_type: str) -> DataFrame:
    """Parse messages of one type into typed columns, dropping duplicates and malformed messages.

    Orders also include their ``items`` array.
    """
    column_exprs = payload_field_exprs(message_type)
    if message_type == "OrderCreated":
        item_exprs = ", ".join(
            f"{expr} AS {name}"
            for name, expr in _build_field_exprs("item", ITEM_FIELDS).items()
        )
        column_exprs["items"] = (
            f"transform(try_variant_get(payload, '$.items', 'array<variant>'), item -> struct({item_exprs}))"
        )
    valid_df = extract_payload(
        messages.where(f"message_type = {quoted(message_type)}")
    ).where("payload IS NOT NULL")
    return valid_df.select("message_id", "sent_at", *named(**column_exprs)).distinct()


def _build_field_exprs(variant_expr: str, fields: Mapping[str, str]) -> dict[str, str]:
    return {
        name: get_field_as(variant_expr, _to_camel_case(name), data_type)
        for name, data_type in fields.items()
    }


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)
