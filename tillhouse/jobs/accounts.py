"""Jobs for customer registration, personal data export and erasure."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from tillhouse.functions.columns import named, quoted
from tillhouse.functions.json_values import to_json_string
from tillhouse.jobs.running import run_in_parallel, stage
from tillhouse.operators import customers
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.readers import create_local_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class PersonalDataRule:
    """Erasure rule for a table whose customer ID column is ``owner``.

    Financial records set ``kept``: instead of being deleted, they have the ID and the ``details`` columns set to null.
    """

    owner: str
    kept: bool = False
    details: tuple[str, ...] = ()


PERSONAL_DATA_RULES = {
    "customer_requests": PersonalDataRule("customer_id"),
    "behaviour_events": PersonalDataRule("customer_id"),
    "placed_orders": PersonalDataRule(
        "customer_id", kept=True, details=("customer_email", "customer_name", "notes")
    ),
    "payment_events": PersonalDataRule("user_id", kept=True),
    "bronze_events": PersonalDataRule("data.customer_id", kept=True),
}

# Order ID column per table, used to link rows that have no customer ID to a customer.
ORDER_ID_COLUMNS = {
    **dict.fromkeys(
        ["placed_orders", "order_events", "payment_events", "stock_movements"],
        "order_id",
    ),
    "bronze_events": "data.order_id",
}
EXPORT_OWNER_COLUMNS = {
    **{name: rule.owner for name, rule in PERSONAL_DATA_RULES.items()},
    "export_requests": "customer_id",
}


def register_customers(requests: DataFrame, output_dir: str) -> DataFrame:
    """Append new customers to the ``customers`` table and return the outcome of each registration.

    Emails registered by a previous run are rejected. Replaying the original request returns its original outcome.
    """
    table = Table(requests.sparkSession, output_dir, "customers")
    registered = customers.registered_customers(requests)
    table.append(
        registered.join(table.read(), "email", "left_anti")
        if table.exists
        else registered
    )
    return customers.registration_outcomes(requests, table.read())


def get_deleted_customer_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct IDs of customers who requested deletion."""
    return requests.where("action = 'Delete'").select("customer_id").distinct()


def export_customer_data(
    tables: Mapping[str, DataFrame], customer_ids: DataFrame, output_dir: str
) -> DataFrame:
    """Write each distinct row for the given customers or their orders as a JSON record, and return the export.

    An order belongs to a customer if a row in any table has both IDs. Rows with a different customer's ID are never
    included in a customer's export.
    """
    owner_ids = materialize(customer_ids.selectExpr("customer_id AS _owner").distinct())
    customer_rows = {
        name: tables[name].join(owner_ids, expr(f"{column} = _owner"))
        for name, column in EXPORT_OWNER_COLUMNS.items()
    }
    orders = materialize(
        union_by_name(
            customer_rows[name].selectExpr("_owner", f"{column} AS _order")
            for name, column in ORDER_ID_COLUMNS.items()
            if name in customer_rows
        ).distinct()
    )
    order_rows = {
        name: tables[name].join(
            orders,
            expr(
                f"{column} = _order AND {EXPORT_OWNER_COLUMNS.get(name, 'NULL')} IS NULL"
            ),
        )
        for name, column in ORDER_ID_COLUMNS.items()
    }
    records = union_by_name(
        df.select(
            *named(
                customer_id="_owner",
                table_name=quoted(name),
                record=to_json_string(f"struct({', '.join(tables[name].columns)})"),
            )
        )
        for name, df in [*customer_rows.items(), *order_rows.items()]
    )
    return (
        Table(customer_ids.sparkSession, output_dir, "customer_export")
        .replace(records.distinct())
        .read()
    )


def erase_customers(
    tables: Mapping[str, DataFrame], customer_ids: DataFrame, output_dir: str
) -> DataFrame:
    """Write a copy of each table to ``erased/<name>`` with the given customers erased, and return row counts.

    Each copy overwrites the previous one and is verified after writing: its stage fails if an erased ID remains.
    The input tables are not modified and must be purged by a retention policy.
    """
    spark = customer_ids.sparkSession
    owner_ids = materialize(customer_ids.selectExpr("customer_id AS _owner").distinct())

    def erase_from_table(name: str) -> tuple:
        with stage(f"erasure/{name}"):
            rule = PERSONAL_DATA_RULES[name]
            before = _count_owned_rows(tables[name], rule, owner_ids)
            cleaned_df = (
                Table(spark, output_dir, f"erased/{name}")
                .replace(remove_or_anonymise_rows(tables[name], rule, owner_ids))
                .read()
            )
            after = _count_owned_rows(cleaned_df, rule, owner_ids)
            if after.owned:
                raise ValueError(f"{after.owned} rows still name an erased customer")
            return (
                name,
                before.rows,
                before.rows - after.rows,
                before.owned if rule.kept else 0,
                after.rows,
            )

    schema = "table_name string, rows_before bigint, rows_removed bigint, rows_anonymised bigint, rows_after bigint"
    return create_local_dataframe(
        spark, run_in_parallel(spark, erase_from_table, tables), schema
    )


def remove_or_anonymise_rows(
    df: DataFrame, rule: PersonalDataRule, owner_ids: DataFrame
) -> DataFrame:
    """Remove or anonymise the rows of the customers listed in the ``_owner`` column of ``owner_ids``."""
    join_condition = expr(f"{rule.owner} = _owner")
    if not rule.kept:
        return df.join(owner_ids, join_condition, "left_anti")
    cleaned_df = df.join(owner_ids, join_condition, "left")
    for path in (rule.owner, *rule.details):
        column, _, field = path.partition(".")
        masked_value = expr(f"if(_owner IS NULL, {path}, NULL)")
        cleaned_df = cleaned_df.withColumn(
            column,
            col(column).withField(field, masked_value) if field else masked_value,
        )
    return cleaned_df.drop("_owner")


def _count_owned_rows(
    df: DataFrame, rule: PersonalDataRule, owner_ids: DataFrame
) -> Row:
    """Return the total row count (``rows``) and the count of rows belonging to the given customers (``owned``)."""
    customer_counts = df.groupBy(*named(customer_id=rule.owner)).count()
    return (
        customer_counts.join(owner_ids, expr("customer_id = _owner"), "left")
        .selectExpr(
            "coalesce(sum(count), 0) AS rows",
            "coalesce(sum(count) FILTER (WHERE _owner IS NOT NULL), 0) AS owned",
        )
        .first()
    )
