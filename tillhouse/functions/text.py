"""SQL predicates for validating IDs, names and contact details."""

EMPTY_GUID = "00000000-0000-0000-0000-000000000000"


def has_text(value: str) -> str:
    """Check that the value contains a character other than Unicode whitespace. Never evaluates to null."""
    return rf"coalesce({value} RLIKE r'\P{{IsWhite_Space}}', false)"


def is_blank(value: str) -> str:
    """Check that the value is null, empty or only Unicode whitespace."""
    return f"(NOT {has_text(value)})"


def has_text_up_to(value: str, max_length: int) -> str:
    """Check that the value is not blank and at most ``max_length`` code points long."""
    return f"({has_text(value)} AND length({value}) <= {max_length})"


def is_guid(value: str) -> str:
    """Check that the entire value is a GUID (8-4-4-4-12 hex digits, case-insensitive). Never evaluates to null."""
    return rf"coalesce({value} RLIKE r'\A\p{{XDigit}}{{8}}(-\p{{XDigit}}{{4}}){{3}}-\p{{XDigit}}{{12}}\z', false)"


def is_email(value: str) -> str:
    """Check that the value has exactly one ``@``, with characters on both sides. Never evaluates to null."""
    return rf"coalesce({value} RLIKE r'\A[^@]+@[^@]+\z', false)"


def contains_ignore_case(value: str, word: str) -> str:
    """Check that the value contains ``word`` (not escaped), ignoring ASCII case. Never evaluates to null."""
    return f"coalesce({value} RLIKE '(?i){word}', false)"
