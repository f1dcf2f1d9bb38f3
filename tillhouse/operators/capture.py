"""Convert business messages to analytics facts. The transformations are stateless and support batch and streaming."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.columns import (
    first_matching_label,
    named,
    named_without_pushdown,
    is_in,
    quoted,
)
from tillhouse.functions.json_values import get_array_length
from tillhouse.functions.text import is_guid
from tillhouse.sources.bus import payload_field_exprs, extract_payload
from tillhouse.sources.envelopes import get_fact_column_mapping
from tillhouse.sources.schemas import EVENT_ID_FIELDS


@dataclass(frozen=True)
class _CaptureSpec:
    """Mapping from a message type to fact columns, either ``copied`` from payload fields or ``computed`` in SQL."""

    message_type: str
    event_type: str
    copied: dict[str, str]
    computed: dict[str, str]

    def columns(self) -> dict[str, str]:
        field_exprs = payload_field_exprs(self.message_type)
        column_exprs = {
            column: field_exprs[field] for column, field in self.copied.items()
        } | self.computed
        return {
            "event_type": quoted(self.event_type),
            "entity_id": column_exprs[EVENT_ID_FIELDS[self.event_type]],
            **column_exprs,
        }


_CAPTURE_SPECS = (
    _CaptureSpec(
        "OrderCreated",
        "OrderEvent",
        copied={
            "event_timestamp": "created_at",
            "order_id": "order_id",
            "customer_id": "customer_id",
            "total_amount": "total_amount",
        },
        computed={
            "status": "'Created'",
            "item_count": get_array_length("payload", "items"),
        },
    ),
    # The message has no payment method field, so the fact stores the currency instead.
    _CaptureSpec(
        "PaymentProcessed",
        "PaymentEvent",
        copied={
            "event_timestamp": "processed_at",
            "payment_id": "payment_id",
            "order_id": "order_id",
            "amount": "amount",
            "status": "status",
            "payment_method": "currency",
        },
        computed={},
    ),
    _CaptureSpec(
        "ProductCreated",
        "ProductEvent",
        copied={
            "event_timestamp": "created_at",
            "product_id": "product_id",
            "name": "name",
            "price": "price",
        },
        computed={"category": "'Uncategorized'", "detail_type": "'Created'"},
    ),
    _CaptureSpec(
        "ProductReserved",
        "InventoryEvent",
        copied={
            "event_timestamp": "reserved_at",
            "product_id": "product_id",
            "order_id": "order_id",
        },
        computed={
            "quantity_change": f"try_subtract(0, {payload_field_exprs('ProductReserved')['quantity']})",
            "quantity_after": "0",
            "detail_type": "'Reserved'",
        },
    ),
)
IS_CAPTURED = is_in("message_type", (spec.message_type for spec in _CAPTURE_SPECS))


def is_captured_as(event_type: str) -> str:
    """Return a SQL predicate matching the messages that are captured as ``event_type``."""
    return is_in(
        "message_type",
        (spec.message_type for spec in _CAPTURE_SPECS if spec.event_type == event_type),
    )


def capture_facts(messages: DataFrame) -> DataFrame:
    """Filter messages to the captured types and add their fact columns, with a ``rejection`` reason for invalid ones."""
    when_clauses: dict[str, list[str]] = {}
    for spec in _CAPTURE_SPECS:
        for column, expr in spec.columns().items():
            when_clauses.setdefault(column, []).append(
                f"WHEN {quoted(spec.message_type)} THEN {expr}"
            )
    column_exprs = {
        column: f"CASE message_type {' '.join(clauses)} END"
        for column, clauses in when_clauses.items()
    }
    facts = extract_payload(messages.where(IS_CAPTURED)).select(
        *messages.columns,
        named_without_pushdown(**column_exprs, is_readable="payload IS NOT NULL"),
    )
    return facts.select(
        "*",
        *named(
            rejection=first_matching_label(
                {
                    "unreadable_payload": "NOT is_readable",
                    "unreadable_time": "event_timestamp IS NULL",
                    "malformed_id": f"NOT {is_guid('entity_id')}",
                }
            )
        ),
    ).drop("is_readable", "entity_id")


def select_facts_by_type(facts: DataFrame, event_type: str) -> DataFrame:
    """Return the valid facts of one event type, projected to that type's columns."""
    valid_facts = facts.where(
        f"rejection IS NULL AND event_type = {quoted(event_type)}"
    )
    return valid_facts.select(
        "message_id",
        "event_type",
        "event_timestamp",
        *get_fact_column_mapping(event_type),
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw body and ``rejection`` reason."""
    return messages.where("rejection IS NOT NULL").select(
        "message_id", "message_type", "sent_at", "body", "rejection"
    )
