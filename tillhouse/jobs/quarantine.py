"""Validate incoming records and split them into accepted and quarantine tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.operators import validation
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.validation import Rules
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class RecordType:
    """A record type's source table, row filter and validation rules.

    ``normalised`` maps column names to the SQL expressions applied to accepted records.
    """

    name: str
    table: str
    id_column: str
    selection: str
    rules: Rules
    normalised: Mapping[str, str] = field(default_factory=dict)


RECORD_TYPES = (
    RecordType(
        "product",
        "product_changes",
        "change_id",
        "change_type IN ('Created', 'Updated')",
        validation.PRODUCT_RULES,
    ),
    RecordType(
        "payment",
        "payment_events",
        "event_id",
        "action = 'Create'",
        validation.PAYMENT_RULES,
        normalised={"currency": "upper(currency)"},
    ),
    RecordType(
        "cart_item",
        "behaviour_events",
        "event_id",
        "event_type = 'AddToCart'",
        validation.CART_ITEM_RULES,
    ),
    RecordType(
        "address",
        "customer_requests",
        "request_id",
        "action = 'AddAddress'",
        validation.ADDRESS_RULES,
    ),
)


def validate_records(
    df: DataFrame,
    record_type: RecordType,
    output_dir: str,
    extra_rules: Rules | None = None,
) -> DataFrame:
    """Write a raw table's valid records, quarantine the invalid ones, and return each record's validation result."""
    accepted_table = Table(df.sparkSession, output_dir, f"accepted/{record_type.name}")
    quarantine_table = Table(
        df.sparkSession, output_dir, f"quarantine/{record_type.name}"
    )
    validated_df = validation.apply_rules(
        df.where(record_type.selection).distinct(), record_type.rules, extra_rules or {}
    )
    normalised_columns = {
        column: F.expr(expr) for column, expr in record_type.normalised.items()
    }
    # Both filters are pushed down to the scan, so each record is shuffled only once, which is cheaper than caching.
    accepted_table.replace(
        validated_df.where("accepted")
        .select(*df.columns)
        .withColumns(normalised_columns)
    )
    quarantine_table.replace(validated_df.where("NOT accepted").drop("accepted"))
    return union_by_name([accepted_table.read(), quarantine_table.read()]).selectExpr(
        f"{quoted(record_type.name)} AS record_type",
        f"{record_type.id_column} AS record_id",
        "failed_fields IS NULL AS accepted",
        "coalesce(failed_fields, '') AS failed_fields",
    )
