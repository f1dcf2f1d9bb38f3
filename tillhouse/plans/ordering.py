"""Plans for order and payment processing and reporting."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import selling
from tillhouse.operators import baskets, notifications, orders, payments, product_sales
from tillhouse.plans.common import TODAY, resolve_output_dir, load_raw_tables
from tillhouse.sources.readers import read_raw
from tillhouse.sources.scratch import materialize


def price_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate submitted orders, price the accepted ones from the catalog, and write accepted and rejected orders."""
    orders_df, products_df = load_raw_tables(
        spark, data_dir, "placed_orders", "products"
    )
    return selling.process_orders(
        orders_df, products_df, f"{resolve_output_dir(spark, out_dir)}/pricing"
    )


def order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's current status from its payment, reservation and status events."""
    return orders.order_states(*_read_orders_and_events(spark, data_dir))


def order_totals_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's total after applying item additions and removals."""
    return orders.totals_after_edits(*_read_orders_and_events(spark, data_dir))


def daily_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts by outcome and the revenue from delivered orders."""
    return orders.daily_outcomes(*_read_orders_and_events(spark, data_dir))


def search_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: str | None = None,
    status: str | None = "Delivered",
    start: datetime | None = datetime(2025, 11, 1, tzinfo=UTC),
    end: datetime | None = datetime(2026, 3, 1, tzinfo=UTC),
    page: int = 2,
    page_size: int = 10,
) -> DataFrame:
    """Return one page of orders filtered by customer, status and time range, newest first."""
    return orders.search_orders(
        *_read_orders_and_events(spark, data_dir),
        customer_id=customer_id,
        status=status,
        start=start,
        end=end,
        page=page,
        page_size=page_size,
    ).drop("status")


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders, newest first."""
    orders_df = read_raw(spark, data_dir, "placed_orders").select(
        "customer_id", "order_id", "created_at", "total_amount"
    )
    return orders.customer_history(orders_df, "customer_id", "order_id")


def product_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold per day, week, month and year."""
    return product_sales.product_period_sales(
        read_raw(spark, data_dir, "placed_orders")
    )


def best_sellers(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    period: str = "month",
    count: int = 10,
) -> DataFrame:
    """Return the top-selling products for the current day, week, month or year."""
    return product_sales.best_sellers(
        read_raw(spark, data_dir, "placed_orders"), today, period, count
    )


def bought_together(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the products most frequently bought with each product."""
    return baskets.find_frequent_pairs(
        read_raw(spark, data_dir, "placed_orders"), count
    )


def notification_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email delivery success rate and average send latency per notification type."""
    return notifications.notification_delivery(
        read_raw(spark, data_dir, "order_events")
    )


def payment_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one gateway charge per chargeable order, with the amount in cents."""
    return payments.payment_charges(read_raw(spark, data_dir, "placed_orders"))


def payment_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's current status by applying only valid state transitions."""
    return payments.payment_states(read_raw(spark, data_dir, "payment_events")).drop(
        "user_id"
    )


def customer_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's payments with their status, newest first."""
    states_df = payments.payment_states(read_raw(spark, data_dir, "payment_events"))
    payments_df = materialize(
        states_df.select(
            "user_id", "payment_id", "created_at", "amount", "currency", "status"
        )
    )
    return orders.customer_history(payments_df, "user_id", "payment_id")


def refund_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision for each refund request, with its reason mapped to a gateway reason code."""
    return payments.refund_decisions(read_raw(spark, data_dir, "payment_events"))


def payment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment success and refund rates, processing time and failure counts by reason."""
    return payments.payment_health(payment_states(spark, data_dir))


def payment_velocity_checks(
    spark: SparkSession, data_dir: str, *, minimum_attempts: int = 4
) -> DataFrame:
    """Return payment attempts where the user made at least `minimum_attempts` attempts in the trailing hour."""
    return payments.velocity_checks(
        read_raw(spark, data_dir, "payment_events"), minimum_attempts
    )


def _read_orders_and_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_raw_tables(spark, data_dir, "placed_orders", "order_events")
