"""Exact arithmetic on monetary amounts. Amounts stay decimal; only ratios are cast to double."""

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def cast_to_money_total(amount: str) -> str:
    """Cast an amount to the wider decimal type used for all sums."""
    return f"CAST({amount} AS {MONEY_TOTAL_TYPE})"


def total(amount: str) -> str:
    """Sum the amounts in a group, returning null if there are no non-null values."""
    return cast_to_money_total(f"sum({amount})")


def sum_or_zero(amount: str) -> str:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return cast_to_money_total(f"coalesce(sum({amount}), 0)")


def divide_money(amount: str, count: str) -> str:
    """Divide an amount by a count, rounding half away from zero to two decimal places.

    Spark's decimal ``avg`` rounds to six places, and rounding that again can be off by a cent in large groups, so
    this uses integer division on cents.
    """
    cents = f"CAST(CAST({amount} AS decimal(30,2)) * 100 AS decimal(32,0))"
    rounded_cents = f"(2 * abs({cents}) + {count}) DIV (2 * greatest({count}, 1))"
    return f"CAST(if({cents} < 0, -0.01, 0.01) * ({rounded_cents}) AS {MONEY_TYPE})"


def divide_or_null(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return f"try_divide(double({numerator}), double({denominator}))"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 if the denominator is 0 or null."""
    return f"coalesce({divide_or_null(numerator, denominator)}, 0D)"
