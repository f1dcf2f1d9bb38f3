"""Plans for customer accounts, personal data handling and record validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import accounts, quarantine
from tillhouse.jobs.running import run_in_parallel
from tillhouse.operators import customers
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.validation import Rules
from tillhouse.plans.common import resolve_output_dir
from tillhouse.sources.readers import read_raw


def register_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate registration requests, reject duplicate emails, and write the new customers."""
    requests_df = read_raw(spark, data_dir, "customer_requests")
    return accounts.register_customers(requests_df, resolve_output_dir(spark, out_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current profile and default address."""
    return customers.customer_profiles(read_raw(spark, data_dir, "customer_requests"))


def list_customers(
    spark: SparkSession, data_dir: str, *, page_size: int = 10, page: int | None = None
) -> DataFrame:
    """List current customers in registration order with pagination metadata, for one page or all pages."""
    return customers.list_customers(
        read_raw(spark, data_dir, "customer_requests"), page_size, page
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no matching customer profile, suggesting a customer by email where possible."""
    return customers.find_orphan_orders(
        read_raw(spark, data_dir, "placed_orders"), customer_profiles(spark, data_dir)
    )


def customer_activity(
    spark: SparkSession, data_dir: str, *, grain: str = "month"
) -> DataFrame:
    """Count new profiles, profile update requests and add-address requests per period."""
    return customers.customer_activity(
        read_raw(spark, data_dir, "customer_requests"), grain
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email, phone number or address, for fraud review."""
    return customers.find_linked_accounts(
        read_raw(spark, data_dir, "customer_requests")
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write table copies with deleted customers' personal data erased and revenue preserved, and report the changes."""
    tables = {
        name: read_raw(spark, data_dir, name) for name in accounts.PERSONAL_DATA_RULES
    }
    deleted_ids = accounts.get_deleted_customer_ids(tables["customer_requests"])
    return accounts.erase_customers(
        tables, deleted_ids, resolve_output_dir(spark, out_dir)
    )


def customer_data_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all customer and order records for each data export request, and count them per customer and table."""
    tables = {
        name: read_raw(spark, data_dir, name)
        for name in accounts.EXPORT_OWNER_COLUMNS | accounts.ORDER_ID_COLUMNS
    }
    exported_df = accounts.export_customer_data(
        tables, tables["export_requests"], resolve_output_dir(spark, out_dir)
    )
    return (
        exported_df.groupBy("customer_id", "table_name")
        .count()
        .withColumnRenamed("count", "record_count")
    )


def validate_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    extra_rules: Mapping[str, Rules] | None = None,
) -> DataFrame:
    """Accept or quarantine product, payment, cart item and address records, with optional extra rules per type."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/records"

    def validate(record_type: quarantine.RecordType) -> DataFrame:
        raw_df = read_raw(spark, data_dir, record_type.table)
        return quarantine.validate_records(
            raw_df, record_type, output_path, (extra_rules or {}).get(record_type.name)
        )

    return union_by_name(run_in_parallel(spark, validate, quarantine.RECORD_TYPES))
