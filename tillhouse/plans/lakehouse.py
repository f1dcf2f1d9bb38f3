"""Plans that build the silver and gold layers."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import named, quoted
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.times import timestamp_literal, is_on_dates
from tillhouse.jobs import incremental, refresh
from tillhouse.operators import gold, silver
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.common import TODAY, split_into_loads, resolve_output_dir
from tillhouse.sources.readers import read_raw, stream_raw
from tillhouse.sources.tables import Table

# Cutoff timestamps that split the input of the incremental plans into successive loads.
SILVER_LOAD_ENDS = (
    datetime(2026, 3, 1, tzinfo=UTC),
    datetime(2026, 3, 31, 19, 30, tzinfo=UTC),
)
GOLD_LOAD_END = datetime(2026, 3, 25, tzinfo=UTC)


def silver_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver orders table with typed events, deduplicated by order and timestamp."""
    return _refresh_silver(
        spark, data_dir, resolve_output_dir(spark, out_dir), silver.ORDERS
    )


def silver_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver payments table with typed events, deduplicated by payment and timestamp."""
    return _refresh_silver(
        spark, data_dir, resolve_output_dir(spark, out_dir), silver.PAYMENTS
    )


def silver_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver products table with typed catalog events, deduplicated by product and timestamp."""
    return _refresh_silver(
        spark, data_dir, resolve_output_dir(spark, out_dir), silver.PRODUCTS
    )


def silver_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver inventory table with typed events, deduplicated by product, order and timestamp."""
    return _refresh_silver(
        spark, data_dir, resolve_output_dir(spark, out_dir), silver.INVENTORY
    )


def silver_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite and validate all four silver tables, and return their row and null counts."""
    bronze_df = read_raw(spark, data_dir, "bronze_events")
    return refresh.refresh_silver(
        spark, bronze_df, f"{resolve_output_dir(spark, out_dir)}/silver"
    )


def lakehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grain: str | None = None,
    database: str | None = "tillhouse_gold",
) -> DataFrame:
    """Overwrite four silver and eight gold tables, register the gold tables, and return all row counts."""
    # A run that writes to a scratch directory must not replace a real lake's catalog entries.
    if database and not out_dir:
        database += "_trial"
    lake = resolve_output_dir(spark, out_dir)
    bronze_df = read_raw(spark, data_dir, "bronze_events")
    return refresh.refresh_lakehouse(
        spark,
        bronze_df,
        f"{lake}/silver",
        f"{lake}/gold",
        grain=grain,
        database=database,
    )


def silver_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    load_ends: Sequence[datetime] = SILVER_LOAD_ENDS,
) -> DataFrame:
    """Merge new bronze files into the silver tables, in loads split by ingestion time, and return the silver rows."""
    silver_dir = f"{resolve_output_dir(spark, out_dir)}/silver"
    bronze_df = stream_raw(spark, data_dir, "bronze_events")
    for feed, load_df in split_into_loads(
        bronze_df, "bronze", "event_processed_utc_time", load_ends
    ):
        incremental.load_silver(load_df, silver_dir, feed=feed)
    return union_by_name(
        refresh.read_silver(spark, silver_dir, table).select(
            *named(
                table_name=quoted(table.name),
                entity_id=table.id_column,
                order_id="order_id" if "order_id" in table.columns else "string(NULL)",
                event_timestamp="event_timestamp",
                event_enqueued_utc_time="event_enqueued_utc_time",
                measure=f"CAST({table.measure} AS {MONEY_TYPE})",
            )
        )
        for table in silver.SILVER_TABLES
    )


def silver_sales_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid sales to the silver sales table, skipping orders that are already loaded."""
    bronze_df = read_raw(spark, data_dir, "bronze_events")
    return incremental.append_sales(
        bronze_df, f"{resolve_output_dir(spark, out_dir)}/silver"
    )


def gold_daily_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    by_date: bool = False,
) -> DataFrame:
    """Overwrite the gold table of orders, revenue and items per day, optionally partitioned by date."""
    return _refresh_gold(spark, data_dir, out_dir, "daily_orders", by_date)


def gold_order_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of order counts and amounts per status."""
    return _refresh_gold(spark, data_dir, out_dir, "order_status")


def gold_product_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of catalog event counts and price statistics per product."""
    return _refresh_gold(spark, data_dir, out_dir, "product_performance")


def gold_category_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of catalog event counts and average price per category."""
    return _refresh_gold(spark, data_dir, out_dir, "category_performance")


def gold_payment_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of payment counts and amounts per status and method."""
    return _refresh_gold(spark, data_dir, out_dir, "payment_metrics")


def gold_daily_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of payment counts and amounts per day and status."""
    return _refresh_gold(spark, data_dir, out_dir, "daily_payments")


def gold_inventory_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of stock movement per product."""
    return _refresh_gold(spark, data_dir, out_dir, "inventory_summary")


def gold_customer_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of orders and lifetime value per customer."""
    return _refresh_gold(spark, data_dir, out_dir, "customer_metrics")


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    new_since: datetime = GOLD_LOAD_END,
    database: str | None = None,
) -> DataFrame:
    """Recompute daily orders only for dates with rows ingested since `new_since`, and flag them as refreshed."""
    gold_dir = f"{resolve_output_dir(spark, out_dir)}/gold"
    bronze_df = read_raw(spark, data_dir, "bronze_events")
    table = Table(spark, gold_dir, "daily_orders")
    if not table.exists:
        historical_df = bronze_df.where(_processed_before_predicate(new_since))
        incremental.refresh_daily_orders(historical_df, historical_df, gold_dir)
    refreshed_dates = incremental.refresh_daily_orders(
        bronze_df,
        bronze_df.where(f"NOT {_processed_before_predicate(new_since)}"),
        gold_dir,
    )
    if database:
        refresh.register_gold_tables(spark, gold_dir, database)
    return table.read().select(
        "*", *named(refreshed=f"{is_on_dates('order_date', refreshed_dates)} IS TRUE")
    )


def gold_daily_sales_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table of sales per day, region and payment method."""
    lake = resolve_output_dir(spark, out_dir)
    summary_df = gold.daily_sales_summary(silver_sales_append(spark, data_dir, lake))
    return Table(spark, lake, "gold/daily_sales_summary").replace(summary_df).read()


def gold_customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
) -> DataFrame:
    """Overwrite the gold table of each customer's lifetime value, first and last order, and loyalty segment."""
    lake = resolve_output_dir(spark, out_dir)
    segments_df = gold.customer_segments(
        silver_sales_append(spark, data_dir, lake), today
    )
    return Table(spark, lake, "gold/customer_segments").replace(segments_df).read()


def _refresh_silver(
    spark: SparkSession, data_dir: str, lake: str, table: silver.SilverTable
) -> DataFrame:
    return refresh.refresh_silver_table(
        spark, read_raw(spark, data_dir, "bronze_events"), f"{lake}/silver", table
    )


def _refresh_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    by_date: bool = False,
) -> DataFrame:
    lake = resolve_output_dir(spark, out_dir)
    _refresh_silver(spark, data_dir, lake, refresh.GOLD_TABLES[name].source)
    return refresh.refresh_gold_table(
        spark, f"{lake}/silver", f"{lake}/gold", name, by_date=by_date
    )


def _processed_before_predicate(moment: datetime) -> str:
    return f"event_processed_utc_time < {timestamp_literal(moment)}"
