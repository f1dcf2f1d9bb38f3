"""Operational reports and dashboard metrics built from the silver and gold event tables."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named, is_in, quoted
from tillhouse.functions.money import (
    cast_to_money_total,
    divide_or_null,
    divide_or_zero,
    total,
    sum_or_zero,
)
from tillhouse.functions.times import as_utc, date_literal, timestamp_literal, utc_date
from tillhouse.operators.frames import cross_join_single_rows, union_by_name
from tillhouse.operators.keyed import first_per_key, join_by_key, lookup_by_keys
from tillhouse.operators.ranking import top_n
from tillhouse.operators.sales import with_growth

# The payment service and its gateway use different status values for a successful payment.
PAID_STATUSES = ("Completed", "succeeded")
# Statuses of a successfully completed order.
COMPLETED_STATUSES = ("Completed", "Delivered")

_NEWEST_FIRST = "event_timestamp DESC NULLS LAST"

# Maps each chart to its source gold table and its label, series and value expressions.
_CHART_SPECS = {
    "revenue_trend": ("daily_orders", utc_date("order_date"), "NULL", "total_revenue"),
    "order_status": ("order_status", "status", "NULL", "order_count"),
    "payment_methods": ("payment_metrics", "payment_method", "NULL", "payment_count"),
    "categories": ("category_performance", "category", "NULL", "product_count"),
    "customer_value": ("customer_metrics", "customer_id", "NULL", "lifetime_value"),
    "inventory_movement": (
        "inventory_summary",
        "product_id",
        "NULL",
        "transaction_count",
    ),
    "payment_volume": (
        "daily_payments",
        utc_date("payment_date"),
        "status",
        "total_amount",
    ),
}


def analytics_summary(
    orders: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    paid_statuses: Sequence[str] = PAID_STATUSES,
) -> DataFrame:
    """Return a single row with the row counts of the four fact tables, revenue and the payment success rate."""
    return cross_join_single_rows(
        orders.selectExpr("count(*) AS total_orders"),
        _aggregate_payments(payments, paid_statuses),
        products.selectExpr("count(*) AS total_products"),
        inventory.selectExpr("count(*) AS total_inventory_events"),
    ).select(
        "*",
        *named(
            avg_order_value=divide_or_zero("total_revenue", "total_orders"),
            payment_success_rate=divide_or_null(
                "successful_payments", "total_payments"
            ),
        ),
    )


def event_kpis(
    orders: DataFrame,
    payments: DataFrame,
    successful_only: bool = True,
    paid_statuses: Sequence[str] = PAID_STATUSES,
) -> DataFrame:
    """Compute order count, payment revenue, revenue per order and payment success rate from the event tables."""
    revenue_column = "total_revenue" if successful_only else "payment_volume"
    totals = cross_join_single_rows(
        orders.selectExpr("count(*) AS total_orders"),
        _aggregate_payments(payments, paid_statuses),
    )
    return totals.select(
        "total_orders",
        *named(
            revenue=revenue_column,
            revenue_per_order=divide_or_zero(revenue_column, "total_orders"),
            payment_success_rate=divide_or_null(
                "successful_payments", "total_payments"
            ),
        ),
    )


def dashboard_kpis(
    daily_orders: DataFrame,
    order_status: DataFrame,
    payment_metrics: DataFrame,
    customer_metrics: DataFrame,
    paid_statuses: Sequence[str] = PAID_STATUSES,
    completed_statuses: Sequence[str] = COMPLETED_STATUSES,
) -> DataFrame:
    """Compute the dashboard KPIs from four gold tables. Average order value is an unweighted mean of daily averages."""

    def status_rate(count_column: str, statuses: Sequence[str]) -> str:
        return divide_or_zero(
            f"sum({count_column}) FILTER (WHERE {is_in('status', statuses)})",
            f"sum({count_column})",
        )

    return cross_join_single_rows(
        daily_orders.agg(
            *named(
                total_revenue=total("total_revenue"),
                total_orders="coalesce(sum(total_orders), 0)",
                average_order_value=divide_or_null(
                    "sum(avg_order_value)", "count(avg_order_value)"
                ),
            )
        ),
        order_status.agg(
            *named(order_completion_rate=status_rate("order_count", completed_statuses))
        ),
        payment_metrics.agg(
            *named(
                payment_success_rate=status_rate("payment_count", paid_statuses),
                total_payment_volume=total("total_amount"),
            )
        ),
        customer_metrics.agg(
            *named(
                total_customers="count(*)",
                average_customer_ltv=divide_or_null(
                    "sum(lifetime_value)", "count(lifetime_value)"
                ),
            )
        ),
    )


def daily_revenue_growth(daily_orders: DataFrame) -> DataFrame:
    """Return day-over-day revenue growth, which is 0 when the previous calendar day has no revenue."""
    daily_revenue = daily_orders.where("order_date IS NOT NULL").select(
        *named(
            grain="'day'",
            period_start=utc_date("order_date"),
            revenue=cast_to_money_total("coalesce(total_revenue, 0)"),
        )
    )
    return with_growth(daily_revenue).selectExpr(
        "period_start AS order_date", "revenue", "prior_revenue", "growth"
    )


def recent_daily_orders(
    orders: DataFrame, today: date, lookback_days: int = 7
) -> DataFrame:
    """Aggregate orders per UTC date, starting ``lookback_days`` before today. Today and future dates are included."""
    return (
        _filter_recent_events(orders, today, lookback_days)
        .groupBy(*named(order_date=utc_date("event_timestamp")))
        .agg(*named(order_count="count(*)", total_amount=sum_or_zero("total_amount")))
    )


def recent_daily_revenue(
    payments: DataFrame,
    today: date,
    lookback_days: int = 7,
    paid_statuses: Sequence[str] = PAID_STATUSES,
) -> DataFrame:
    """Sum successful payments per UTC date, starting ``lookback_days`` before today. Refunds are not subtracted."""
    successful_payments = _filter_recent_events(payments, today, lookback_days).where(
        is_in("status", paid_statuses)
    )
    return successful_payments.groupBy(
        *named(payment_date=utc_date("event_timestamp"))
    ).agg(*named(revenue=sum_or_zero("amount"), payment_count="count(*)"))


def popular_products(inventory: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by reserved units. Later releases are not subtracted."""
    return top_n(
        _aggregate_reserved_units(inventory), "total_quantity DESC, product_id", limit
    )


def top_products_by_name(
    inventory: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top product names by reserved units, combining products that have the same latest name."""
    latest_names = first_per_key(
        products.where("product_name IS NOT NULL"), ["product_id"], _NEWEST_FIRST
    )
    grouped_by_name = (
        _aggregate_reserved_units(inventory)
        .join(latest_names, "product_id")
        .groupBy("product_name")
    )
    return top_n(
        grouped_by_name.agg(*named(quantity_sold="sum(total_quantity)")),
        "quantity_sold DESC, product_name",
        limit,
    )


def leaderboard(
    mart: DataFrame,
    board_name: str,
    entity_column: str,
    metric_column: str,
    limit: int = 20,
) -> DataFrame:
    """Return a mart's top rows by ``metric_column``, in the schema shared by all leaderboards."""
    entries = mart.select(
        *named(entity_id=entity_column, metric=cast_to_money_total(metric_column))
    )
    ranked = top_n(entries, "metric DESC NULLS LAST, entity_id NULLS LAST", limit)
    return ranked.selectExpr(f"{quoted(board_name)} AS board", "*")


def reconcile_orders(
    orders: DataFrame, payments: DataFrame, paid_statuses: Sequence[str] = PAID_STATUSES
) -> DataFrame:
    """Reconcile each order's total with the amount paid, using the latest event for each order and payment."""
    payments_per_order = (
        first_per_key(payments, ["payment_id"], _NEWEST_FIRST)
        .groupBy("order_id")
        .agg(
            *named(
                attempts="count(*)",
                paid=f"sum(amount) FILTER (WHERE {is_in('status', paid_statuses)})",
            )
        )
    )
    return (
        first_per_key(orders, ["order_id"], _NEWEST_FIRST)
        .join(payments_per_order, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "total_amount",
            *named(
                attempts="coalesce(attempts, 0)",
                paid_amount=cast_to_money_total("coalesce(paid, 0)"),
                balance=cast_to_money_total("total_amount - coalesce(paid, 0)"),
            ),
        )
    )


def daily_orders_vs_payments(
    daily_orders: DataFrame,
    daily_payments: DataFrame,
    paid_statuses: Sequence[str] = PAID_STATUSES,
) -> DataFrame:
    """Compare each day's order revenue with that day's payments, using the two daily gold tables."""
    combined = union_by_name(
        [
            daily_orders.selectExpr(
                f"{utc_date('order_date')} AS report_date",
                "total_orders",
                "total_revenue",
            ),
            daily_payments.select(
                "payment_count",
                *named(
                    report_date=utc_date("payment_date"),
                    paid=f"if({is_in('status', paid_statuses)}, total_amount, NULL)",
                ),
            ),
        ]
    )
    return (
        combined.where("report_date IS NOT NULL")
        .groupBy("report_date")
        .agg(
            *named(
                total_orders="coalesce(sum(total_orders), 0)",
                order_revenue=sum_or_zero("total_revenue"),
                payment_count="coalesce(sum(payment_count), 0)",
                paid_amount=sum_or_zero("paid"),
            )
        )
        .select("*", *named(gap=cast_to_money_total("order_revenue - paid_amount")))
    )


def product_price_and_stock(
    product_performance: DataFrame, inventory_summary: DataFrame
) -> DataFrame:
    """Left join each product's price statistics with its stock movement."""
    stock = inventory_summary.drop("min_quantity", "max_quantity")
    return join_by_key(product_performance, stock, ["product_id"])


def _aggregate_payments(payments: DataFrame, paid_statuses: Sequence[str]) -> DataFrame:
    is_paid = is_in("status", paid_statuses)
    return payments.agg(
        *named(
            total_payments="count(*)",
            successful_payments=f"count_if({is_paid})",
            total_revenue=sum_or_zero(f"if({is_paid}, amount, NULL)"),
            payment_volume=sum_or_zero("amount"),
        )
    )


def _filter_recent_events(
    events: DataFrame, today: date, lookback_days: int
) -> DataFrame:
    return events.where(
        f"event_timestamp >= {timestamp_literal(as_utc(today).date() - timedelta(days=lookback_days))}"
    )


def _aggregate_reserved_units(inventory: DataFrame) -> DataFrame:
    return (
        inventory.where("inventory_event_type = 'Reserved'")
        .groupBy("product_id")
        .agg(
            *named(
                reservation_count="count(*)",
                total_quantity="coalesce(sum(abs(bigint(quantity_change))), 0)",
            )
        )
    )


def dashboard_charts(
    marts: Mapping[str, DataFrame],
    start: date | None = None,
    end: date | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the data points for all charts, with optional filters. ``marts`` holds the gold tables keyed by name.

    The inclusive date range filters daily orders, and daily payments are restricted to the remaining order dates.
    The category filters category performance, and inventory is restricted to the products in that category.
    """
    marts = dict(marts)
    if start or end:
        filtered_orders = marts["daily_orders"].where(
            f"{utc_date('order_date')} BETWEEN {date_literal(start or date.min)} AND {date_literal(end or date.max)}"
        )
        filtered_payments = lookup_by_keys(
            marts["daily_payments"],
            filtered_orders.selectExpr("order_date AS payment_date"),
            "payment_date",
        )
        marts |= {"daily_orders": filtered_orders, "daily_payments": filtered_payments}
    if category is not None:
        category_filter = f"category = {quoted(category)}"
        filtered_inventory = lookup_by_keys(
            marts["inventory_summary"],
            marts["product_performance"].where(category_filter),
            "product_id",
        )
        marts |= {
            "category_performance": marts["category_performance"].where(
                category_filter
            ),
            "inventory_summary": filtered_inventory,
        }
    data_points = union_by_name(
        marts[mart_name].select(
            *named(
                chart=quoted(chart),
                label=f"string({label})",
                series=series,
                value=cast_to_money_total(value),
            )
        )
        for chart, (mart_name, label, series, value) in _CHART_SPECS.items()
    )
    return data_points.groupBy("chart", "label", "series").agg(
        *named(value=total("value"))
    )
