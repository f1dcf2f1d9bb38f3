"""Plans for reports and dashboard metrics."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.refresh import GOLD_TABLES
from tillhouse.operators import customer_value, gold, ranking, reports, sales
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.silver import (
    INVENTORY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SILVER_TABLES,
)
from tillhouse.plans.common import (
    TODAY,
    load_silver_table,
    load_silver_sales,
    load_mart,
    resolve_output_dir,
)
from tillhouse.plans.lakehouse import lakehouse_refresh
from tillhouse.sources.scratch import materialize


def analytics_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return a single row with the four fact tables' row counts, revenue and the payment success rate."""
    return reports.analytics_summary(
        *(
            load_silver_table(spark, data_dir, table, lake_dir)
            for table in SILVER_TABLES
        )
    )


def event_kpis(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    successful_only: bool = True,
) -> DataFrame:
    """Compute order count, payment revenue, revenue per order and payment success rate from silver events."""
    orders, payments = (
        load_silver_table(spark, data_dir, table, lake_dir)
        for table in (ORDERS, PAYMENTS)
    )
    return reports.event_kpis(orders, payments, successful_only)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the dashboard's revenue, order, payment and customer KPIs from the gold marts."""
    if lake_dir:
        mart_names = (
            "daily_orders",
            "order_status",
            "payment_metrics",
            "customer_metrics",
        )
        return reports.dashboard_kpis(
            *(load_mart(spark, data_dir, name, lake_dir) for name in mart_names)
        )
    orders = load_silver_table(spark, data_dir, ORDERS)
    orders = materialize(
        orders.select(
            "customer_id", "total_amount", "status", "item_count", "event_timestamp"
        )
    )
    return reports.dashboard_kpis(
        gold.daily_orders(orders),
        gold.order_status(orders),
        gold.payment_metrics(load_silver_table(spark, data_dir, PAYMENTS)),
        gold.customer_metrics(orders),
    )


def dashboard_charts_from_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    start: date | None = TODAY.replace(month=1, day=1),
    end: date | None = TODAY,
    category: str | None = "Cookware",
) -> DataFrame:
    """Return chart data from stored gold tables, filtered by date and category. Builds a lake if none is given."""
    if not lake_dir:
        lake_dir = resolve_output_dir(spark, None)
        lakehouse_refresh(spark, data_dir, lake_dir, database=None)
    marts = {name: load_mart(spark, data_dir, name, lake_dir) for name in GOLD_TABLES}
    return reports.dashboard_charts(marts, start, end, category)


def daily_revenue_growth(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return daily order revenue with day-over-day growth."""
    return reports.daily_revenue_growth(
        load_mart(spark, data_dir, "daily_orders", lake_dir)
    )


def recent_daily_orders(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    today: date = TODAY,
    days: int = 7,
) -> DataFrame:
    """Return daily order totals over a lookback window of ``days`` days."""
    return reports.recent_daily_orders(
        load_silver_table(spark, data_dir, ORDERS, lake_dir), today, days
    )


def recent_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    today: date = TODAY,
    days: int = 7,
) -> DataFrame:
    """Return daily revenue from successful payments over a lookback window of ``days`` days."""
    return reports.recent_daily_revenue(
        load_silver_table(spark, data_dir, PAYMENTS, lake_dir), today, days
    )


def latest_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, count: int = 10
) -> DataFrame:
    """Return the most recent rows of the silver orders table."""
    return ranking.latest_rows(
        load_silver_table(spark, data_dir, ORDERS, lake_dir),
        "event_timestamp",
        "order_id",
        count,
    )


def popular_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, count: int = 10
) -> DataFrame:
    """Return the top products by units reserved."""
    return reports.popular_products(
        load_silver_table(spark, data_dir, INVENTORY, lake_dir), count
    )


def top_products_by_name(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, count: int = 10
) -> DataFrame:
    """Return the top product names by units sold."""
    inventory, products = (
        load_silver_table(spark, data_dir, table, lake_dir)
        for table in (INVENTORY, PRODUCTS)
    )
    return reports.top_products_by_name(inventory, products, count)


def leaderboards(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, count: int = 20
) -> DataFrame:
    """Return the top products by catalog events, customers by lifetime value and products by stock movements."""
    products = load_mart(spark, data_dir, "product_performance", lake_dir)
    customers = load_mart(spark, data_dir, "customer_metrics", lake_dir)
    inventory = load_mart(spark, data_dir, "inventory_summary", lake_dir)
    return union_by_name(
        [
            reports.leaderboard(
                products, "products", "product_id", "event_count", count
            ),
            reports.leaderboard(
                customers, "customers", "customer_id", "lifetime_value", count
            ),
            reports.leaderboard(
                inventory, "stock_movers", "product_id", "transaction_count", count
            ),
        ]
    )


def order_payment_reconciliation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile orders with payments, returning each order's paid amount and outstanding or overpaid balance."""
    return reports.reconcile_orders(
        *(
            load_silver_table(spark, data_dir, table, lake_dir)
            for table in (ORDERS, PAYMENTS)
        )
    )


def daily_orders_vs_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare order revenue with payments for each day."""
    return reports.daily_orders_vs_payments(
        load_mart(spark, data_dir, "daily_orders", lake_dir),
        load_mart(spark, data_dir, "daily_payments", lake_dir),
    )


def product_price_and_stock(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join each product's price statistics with its stock movement summary."""
    return reports.product_price_and_stock(
        load_mart(spark, data_dir, "product_performance", lake_dir),
        load_mart(spark, data_dir, "inventory_summary", lake_dir),
    )


def top_decile_customer_value(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the total and share of lifetime value for the top decile of customers."""
    return customer_value.top_decile_value(
        load_mart(spark, data_dir, "customer_metrics", lake_dir)
    )


def ltv_histogram(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    width: Decimal = Decimal(100),
) -> DataFrame:
    """Count customers per lifetime value bin."""
    return customer_value.ltv_histogram(
        load_mart(spark, data_dir, "customer_metrics", lake_dir), width
    )


def rfm_scores(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    today: date = TODAY,
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customer_value.rfm_scores(
        load_silver_sales(spark, data_dir, lake_dir), today
    )


def sales_kpis(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute revenue, order count and average order value overall, by region and by payment method."""
    return sales.sales_kpis(load_silver_sales(spark, data_dir, lake_dir))


def revenue_to_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return daily revenue with month-to-date and year-to-date totals."""
    return sales.revenue_to_date(load_silver_sales(spark, data_dir, lake_dir))


def sales_rollup_growth(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Roll up sales by day, week and month, with period-over-period growth."""
    return sales.with_growth(
        sales.sales_rollup(load_silver_sales(spark, data_dir, lake_dir))
    )


def revenue_anomalies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return daily revenue per region, flagging outliers against a trailing four-week baseline."""
    return sales.revenue_anomalies(load_silver_sales(spark, data_dir, lake_dir))


def cohort_retention(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the share of each monthly cohort that buys again in later months."""
    return sales.cohort_retention(load_silver_sales(spark, data_dir, lake_dir))


def new_vs_returning(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return monthly orders, revenue and counts of new and returning customers."""
    return sales.new_vs_returning(load_silver_sales(spark, data_dir, lake_dir))


def period_summary(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    start: date = TODAY.replace(month=1, day=1),
    end: date = TODAY,
) -> DataFrame:
    """Summarize orders, revenue and new and returning customers for a date range (year to date by default)."""
    return sales.period_summary(
        load_silver_sales(spark, data_dir, lake_dir), start, end
    )
