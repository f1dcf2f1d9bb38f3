"""Encode and decode the event log's JSON envelope, ``{"EventType": ..., "Timestamp": ..., "Data": {...}}``.

Parsing and encoding are row-wise, so they work on both batch and streaming DataFrames.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named, named_without_pushdown, is_in, quoted
from tillhouse.functions.json_values import (
    to_json_string,
    parse_json_with_schema,
    is_string,
    get_field,
    get_field_as,
    build_object_schema,
    parse_json_with_sentinel,
    extract_complete_json,
)
from tillhouse.functions.times import utc_date
from tillhouse.sources.schemas import BRONZE_FIELDS, EVENT_FIELDS, FACT_TYPES

MESSAGE_COLUMNS = (
    "partition_id",
    "sequence_number",
    "byte_offset",
    "enqueued_time",
    "body",
)
IS_VALID = "event_type IS NOT NULL AND event_timestamp IS NOT NULL"


def member_name(field: str) -> str:
    """Convert a snake_case payload field name to its PascalCase JSON key."""
    return field.title().replace("_", "")


def get_fact_column_mapping(event_type: str) -> dict[str, str]:
    """Map flattened column names to payload field names.

    The payload's ``event_type`` becomes ``detail_type`` to avoid colliding with the envelope's event type.
    """
    return {
        "detail_type" if field == "event_type" else field: field
        for field in EVENT_FIELDS[event_type]
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the event log message schema.

    Kafka offsets are sequence numbers, not byte positions, so ``byte_offset`` is null.
    """
    return records.selectExpr(
        "offset AS sequence_number",
        "bigint(partition) AS partition_id",
        "bigint(NULL) AS byte_offset",
        "timestamp AS enqueued_time",
        "string(value) AS body",
    )


def parse_json_body(messages: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` into a ``document`` column, which is null unless the body is one complete JSON value.

    The document contains at least the body's fields that are declared in ``schema``.
    """
    parsed_df = messages.select(
        "*", named_without_pushdown(parsed=parse_json_with_sentinel("string(body)"))
    )
    document_expr = f"coalesce({extract_complete_json('parsed', 'string(body)')}, {parse_json_with_schema('string(body)', schema)})"
    return parsed_df.select(
        *messages.columns, named_without_pushdown(document=document_expr)
    )


def extract_envelope_fields(
    messages: DataFrame, extra_keys: Iterable[str] = ()
) -> DataFrame:
    """Add ``event_type``, ``event_timestamp`` and the variant ``payload``, each null if it cannot be parsed.

    ``extra_keys`` lists the payload's JSON keys that the caller needs in addition to the bronze fields.
    """
    event_type_expr = get_field_as("document", "EventType")
    schema = build_object_schema(
        ["EventType", "Timestamp"],
        Data=build_object_schema([*map(member_name, BRONZE_FIELDS), *extra_keys]),
    )
    return (
        parse_json_body(messages, schema)
        .select(
            "*",
            named_without_pushdown(
                event_type=f"if({is_string(get_field('document', 'EventType'))}, nullif({event_type_expr}, ''), NULL)",
                event_timestamp=get_field_as("document", "Timestamp", "timestamp"),
                payload=get_field("document", "Data"),
            ),
        )
        .drop("document")
    )


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Add the event type, timestamp and UTC date parts to each message, preserving the raw body.

    Invalid messages are retained; use ``IS_VALID`` to identify them.
    """
    event_date = utc_date("event_timestamp")
    return extract_envelope_fields(messages).select(
        "event_type",
        "event_timestamp",
        *named(
            year=f"year({event_date})",
            month=f"month({event_date})",
            day=f"day({event_date})",
        ),
        *MESSAGE_COLUMNS,
    )


def parse_typed_events(messages: DataFrame) -> DataFrame:
    """Flatten order, payment, product and inventory messages; columns that don't apply to a row's type are null."""
    column_mapping = {
        column: field
        for event_type in FACT_TYPES
        for column, field in get_fact_column_mapping(event_type).items()
    }
    return (
        extract_envelope_fields(messages)
        .where(is_in("event_type", FACT_TYPES))
        .select(
            "event_type",
            "partition_id",
            "sequence_number",
            "event_timestamp",
            *named(
                **{
                    column: _fact_field_expr(field)
                    for column, field in column_mapping.items()
                }
            ),
        )
    )


def to_bronze(messages: DataFrame) -> DataFrame:
    """Convert valid messages, whether from the source or already landed, to the bronze schema used by silver jobs.

    A message's log position is the tiebreaker for deduplication. Messages that have not been landed use their enqueue
    time as the processing time. Landed messages keep their ``event_type`` partition value, so filters on the type
    benefit from partition pruning.
    """
    is_landed = "landed_at" in messages.columns
    landing_exprs = (
        ["landed_at", "event_type AS landed_type"]
        if is_landed
        else ["enqueued_time AS landed_at"]
    )
    data_exprs = ", ".join(
        f"{_fact_field_expr(field)} AS {field}" for field in BRONZE_FIELDS
    )
    return (
        extract_envelope_fields(messages.selectExpr(*MESSAGE_COLUMNS, *landing_exprs))
        .where(IS_VALID)
        .selectExpr(
            "sequence_number AS event_id",
            "landed_type AS event_type" if is_landed else "event_type",
            "event_timestamp",
            f"struct({data_exprs}) AS data",
            "landed_at AS event_processed_utc_time",
            "partition_id",
            "enqueued_time AS event_enqueued_utc_time",
            "partition_id AS log_partition",
        )
    )


def extract_payload_fields(
    messages: DataFrame, event_types: tuple[str, ...], paths: Mapping[str, str]
) -> DataFrame:
    """Return distinct valid messages of the given types, with JSON paths under ``Data`` extracted as string columns."""
    parsed_df = extract_envelope_fields(
        messages, [re.split(r"[.\[]", path)[0] for path in paths.values()]
    )
    return (
        parsed_df.where(f"{IS_VALID} AND {is_in('event_type', event_types)}")
        .select(
            "event_type",
            "event_timestamp",
            "partition_id",
            "sequence_number",
            *named(
                **{
                    column: get_field_as("payload", path)
                    for column, path in paths.items()
                }
            ),
        )
        .distinct()
    )


def encode_envelopes(
    facts: DataFrame, event_type: str, *passthrough_columns: str
) -> DataFrame:
    """Serialize flattened facts of one type as JSON envelopes, including null fields.

    The result contains ``passthrough_columns`` followed by the envelope in ``body``.
    """
    data_exprs = ", ".join(
        f"{column} AS {member_name(field)}"
        for column, field in get_fact_column_mapping(event_type).items()
    )
    envelope_expr = f"struct({quoted(event_type)} AS EventType, event_timestamp AS Timestamp, struct({data_exprs}) AS Data)"
    return facts.select(
        *passthrough_columns, *named(body=to_json_string(envelope_expr))
    )


def _fact_field_expr(field: str) -> str:
    types_with_field = [
        event_type for event_type, fields in EVENT_FIELDS.items() if field in fields
    ]
    value_expr = get_field_as("payload", member_name(field), BRONZE_FIELDS[field])
    return f"if({is_in('event_type', types_with_field)}, {value_expr}, NULL)"
