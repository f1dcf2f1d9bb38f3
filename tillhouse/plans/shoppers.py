"""Batch and streaming plans for product views, cart activity and cart abandonment."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import named
from tillhouse.functions.times import in_lookback
from tillhouse.jobs import selling
from tillhouse.operators import behaviour, carts, monitoring
from tillhouse.plans.common import NOW, resolve_output_dir, load_raw_tables
from tillhouse.sources.readers import read_raw, stream_raw
from tillhouse.sources.tables import DEFAULT_BUCKETS, Table
from tillhouse.streaming import monitors
from tillhouse.streaming.cart_alerts import CartAlerts
from tillhouse.streaming.runtime import run_to_end


def capture_product_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write product views to the behaviour fact table with defaults applied, and return them flattened."""
    views = behaviour.capture_product_views(
        read_raw(spark, data_dir, "behaviour_events")
    )
    facts = (
        Table(spark, resolve_output_dir(spark, out_dir), "behaviour")
        .replace(views)
        .read()
    )
    property_columns = named(
        **{name: f"properties['{name}']" for name in behaviour.VIEW_DEFAULTS}
    )
    return facts.select("*", *property_columns).drop("properties")


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view, add-to-cart and purchase counts, revenue and conversion rate per product."""
    return behaviour.product_conversion(read_raw(spark, data_dir, "behaviour_events"))


def shopping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events into visits with their channel, revenue and funnel stage reached."""
    return behaviour.shopping_visits(read_raw(spark, data_dir, "behaviour_events"))


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily, weekly and monthly active customer counts for each day."""
    return behaviour.active_customers(read_raw(spark, data_dir, "behaviour_events"))


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue to the traffic channel of the last product view before each order (last touch)."""
    return behaviour.revenue_attribution(
        *load_raw_tables(spark, data_dir, "placed_orders", "behaviour_events")
    )


def conversion_funnel(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Count views, add-to-cart events and orders in the last hour."""
    return behaviour.conversion_funnel(
        *load_raw_tables(spark, data_dir, "behaviour_events", "placed_orders"), now
    )


def top_viewed_products(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the ten most viewed products in the last hour."""
    return behaviour.top_viewed_products(
        read_raw(spark, data_dir, "behaviour_events"), now
    )


def recent_sales_per_minute(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW, minutes: int = 15
) -> DataFrame:
    """Compute revenue, order count and average order value per minute over the lookback window."""
    sales = monitoring.raw_sales(read_raw(spark, data_dir, "bronze_events"))
    return monitoring.sales_per_minute(
        sales.where(in_lookback("event_timestamp", now, timedelta(minutes=minutes)))
    )


def cart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items in each customer's current cart."""
    return carts.cart_lines(read_raw(spark, data_dir, "behaviour_events"))


def cart_checkout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each open cart's total including tax, and write an order request for it."""
    events = read_raw(spark, data_dir, "behaviour_events")
    return selling.check_out_carts(
        events, f"{resolve_output_dir(spark, out_dir)}/checkout"
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return add-to-cart events from the last 30 minutes whose customer placed no order in that window."""
    return carts.abandoned_carts(
        *load_raw_tables(spark, data_dir, "behaviour_events", "placed_orders"), now
    )


def abandoned_cart_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each abandonment event with its cart's items and total value, and return one row per item."""
    facts = selling.record_abandoned_carts(
        read_raw(spark, data_dir, "behaviour_events"),
        resolve_output_dir(spark, out_dir),
    )
    return facts.selectExpr(
        "event_id",
        "customer_id",
        "session_id",
        "abandoned_at",
        "inline(items)",
        "total_value",
    )


def abandoned_cart_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each add-to-cart event not followed by an order within 30 minutes, and return the alerts."""
    alerts = CartAlerts(spark, f"{resolve_output_dir(spark, out_dir)}/cart_alerts")
    events = stream_raw(spark, data_dir, "behaviour_events")
    orders = stream_raw(spark, data_dir, "placed_orders")
    run_to_end(alerts.start(events, orders, interval=None))
    alerts.finish()
    return alerts.read()


def sales_per_minute_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the per-minute revenue and order count table from the sales stream."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/sales_per_minute"
    run_to_end(
        monitors.start_sales_per_minute(
            stream_raw(spark, data_dir, "bronze_events"), output_path, interval=None
        )
    )
    return monitors.read_monitor(spark, output_path)


def top_viewed_products_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ten most viewed products for each one-hour sliding window."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/top_viewed"
    run_to_end(
        monitors.start_top_viewed(
            stream_raw(spark, data_dir, "behaviour_events"), output_path, interval=None
        )
    )
    return monitors.read_monitor(spark, output_path)


def conversion_funnel_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the conversion funnel for each one-hour sliding window."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/funnel"
    events = stream_raw(spark, data_dir, "behaviour_events")
    orders = stream_raw(spark, data_dir, "placed_orders")
    run_to_end(monitors.start_funnel(events, orders, output_path, interval=None))
    return monitors.read_monitor(spark, output_path)


def running_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update order counts and revenue per day, customer and product."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/running_metrics"
    orders = stream_raw(spark, data_dir, "placed_orders")
    run_to_end(
        monitors.start_running_metrics(
            orders, output_path, buckets=buckets, interval=None
        )
    )
    return monitors.read_monitor(spark, output_path)
