"""Helpers for column aliases, string literals and conditional expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg`` from ``name="expression"`` arguments."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def named_without_pushdown(**expressions: str) -> Column:
    """Like ``named``, but block predicate pushdown. Use for expensive expressions that a later filter references.

    Spark pushes a filter below a projection by inlining the projection's expressions into it. These columns come
    from a single-row generator, and filters on them cannot be pushed below it, so each is evaluated only once.
    """
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return expr(f"inline(array(struct({fields})))")


def quoted(text: str) -> str:
    """Return a SQL string literal. The dollar sign is escaped because Spark substitutes ``${...}`` before parsing."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    """Check whether the value exactly matches one of the given strings."""
    literals = ", ".join(quoted(text) for text in allowed_values)
    return f"({value} IN ({literals}))" if literals else "false"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def is_not_true(condition: str) -> str:
    """Check whether a condition is false or null."""
    return f"(({condition}) IS NOT TRUE)"
