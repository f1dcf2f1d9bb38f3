"""JSON serialization, and strict parsing using Spark's variant type.

Each body is parsed once. Fields are then cast individually, so an invalid value does not affect other fields, and
numbers are never converted through a double. Only a body that the variant parser rejects is parsed again, using an
explicit schema.
"""

from collections.abc import Iterable

from tillhouse.functions.columns import quoted
from tillhouse.functions.times import parse_iso_timestamp


def to_json_string(value: str) -> str:
    """Serialize a struct to JSON, keeping null fields and writing timestamps in UTC with microsecond precision."""
    timestamp_format = quoted("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return f"to_json({value}, map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', {timestamp_format}))"


def parse_json_with_sentinel(body: str) -> str:
    """Parse the body and its byte length as a variant array, or null if invalid; see ``extract_complete_json``."""
    return f"try_parse_json(concat('[', {body}, ',', octet_length({body}), ']'))"


def extract_complete_json(parsed: str, body: str) -> str:
    """Extract the JSON value from a ``parse_json_with_sentinel`` result, or null if the body has trailing content.

    Spark's parser stops after the first value. Finding the length sentinel immediately after that value confirms
    that it spanned the whole body.
    """
    return f"if(try_variant_get({parsed}, '$[1]', 'int') = octet_length({body}), variant_get({parsed}, '$[0]'), NULL)"


def build_object_schema(field_names: Iterable[str], **nested_schemas: str) -> str:
    """Build a struct schema for ``parse_json_with_schema``, with variant fields and explicitly typed nested fields."""
    field_types = dict.fromkeys(field_names, "variant") | nested_schemas
    return f"struct<{', '.join(f'`{name}`: {data_type}' for name, data_type in field_types.items())}>"


def parse_json_with_schema(body: str, schema: str) -> str:
    """Parse only the schema's fields into a variant, or return null unless the body is one complete JSON value.

    This handles valid JSON that the variant parser rejects because of a duplicate key or an oversized field. For
    duplicate keys, the last value is used. The first pass only validates syntax, because a pass that converts fields
    would ignore errors.
    """
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    body_with_sentinel = (
        f"""concat('{{"value":', {body}, ',"size":', octet_length({body}), '}}')"""
    )
    is_complete = f"from_json({body_with_sentinel}, 'size int', {strict_options}).size = octet_length({body})"
    projected_json = (
        f"to_json(from_json({body}, {quoted(schema)}), map('ignoreNullFields', 'true'))"
    )
    return f"if({is_complete}, try_parse_json({projected_json}), NULL)"


def get_field(value: str, path: str) -> str:
    """Return the variant at a dot-separated, case-sensitive path, or null if it is missing."""
    return f"try_variant_get({value}, '$.{path}')"


def get_field_as(value: str, path: str, data_type: str = "string") -> str:
    """Cast a field from its string form, so quoted numbers are accepted. Return null if it is missing or invalid."""
    string_value = f"try_variant_get({value}, '$.{path}', 'string')"
    return (
        parse_iso_timestamp(string_value)
        if data_type == "timestamp"
        else f"try_cast({string_value} AS {data_type})"
    )


def get_array_length(value: str, path: str) -> str:
    """Return the length of an array field, or 0 if the field is missing or not an array."""
    return f"coalesce(array_size(try_variant_get({value}, '$.{path}', 'array<variant>')), 0)"


def is_object(value: str) -> str:
    """Check whether a variant is a JSON object, the only type that casts to a struct. The result is never null."""
    return f"(try_variant_get({value}, '$', 'struct<any_member: variant>') IS NOT NULL)"


def is_string(value: str) -> str:
    """Check whether a variant is a JSON string."""
    return f"(schema_of_variant({value}) = 'STRING')"
