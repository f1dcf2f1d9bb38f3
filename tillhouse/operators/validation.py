"""Record validation rules and helpers for applying them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from tillhouse.functions.text import (
    EMPTY_GUID,
    has_text,
    has_text_up_to,
    is_blank,
    is_email,
)

Rules = Mapping[str, str | Column]

# Each rule set maps a field name to the condition that a valid record must satisfy.
PRODUCT_RULES = {
    "product_id": has_text("product_id"),
    "name": has_text("name"),
    "price": "price > 0",
    "stock_quantity": "stock_quantity >= 0",
}
PAYMENT_RULES = {
    "amount": "amount >= 0",
    "currency": f"{has_text('currency')} AND length(currency) = 3",
    "order_id": f"order_id != '{EMPTY_GUID}'",
    "user_id": f"user_id != '{EMPTY_GUID}'",
}
CART_ITEM_RULES = {
    "product_id": has_text("product_id"),
    "product_name": has_text("product_name"),
    "price": "price > 0",
    "quantity": "quantity > 0",
}
ADDRESS_RULES = {
    "street": has_text_up_to("address.street", 200),
    "city": has_text_up_to("address.city", 100),
    "state": has_text_up_to("address.state", 100),
    "postal_code": has_text_up_to("address.postal_code", 20),
    "country": has_text_up_to("address.country", 100),
}
PROFILE_RULES = {
    "first_name": has_text_up_to("first_name", 100),
    "last_name": has_text_up_to("last_name", 100),
    "phone_number": f"{is_blank('phone_number')} OR length(phone_number) <= 20",
}
REGISTRATION_RULES = {"email": is_email("email"), **PROFILE_RULES}
ADJUSTMENT_RULES = {
    "product_id": has_text("product_id"),
    "quantity": "quantity != 0",
    "reason": has_text_up_to("reason", 500),
}
RESERVATION_LINE_RULES = {
    "product_id": has_text("product_id"),
    "quantity": "quantity > 0",
}


def passes_all_rules(rules: Mapping[str, str]) -> str:
    """Build a SQL predicate that is true if a record passes all rules and false otherwise, never null."""
    return f"coalesce({' AND '.join(f'({rule})' for rule in rules.values())}, false)"


def apply_rules(df: DataFrame, *rule_sets: Rules) -> DataFrame:
    """Add ``failed_fields``, a comma-separated list of failed rule names in rule order, and an ``accepted`` flag.

    A rule is a SQL expression or a Column, and a null result counts as a failure. Rules with the same name in
    multiple sets are combined with AND.
    """
    conditions: dict[str, Column] = {}
    for rules in rule_sets:
        for name, rule in rules.items():
            condition = expr(rule) if isinstance(rule, str) else rule
            conditions[name] = (
                conditions[name] & condition if name in conditions else condition
            )
    failures = [
        when(condition, None).otherwise(name) for name, condition in conditions.items()
    ]
    validated = df.withColumn("failed_fields", concat_ws(",", *failures))
    return validated.withColumn("accepted", expr("failed_fields = ''"))
