"""Sales aggregates per product and period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.times import (
    DAY,
    date_literal,
    explode_periods,
    timestamp_literal,
    period_start,
    utc_date,
)
from tillhouse.operators.keyed import join_by_key
from tillhouse.operators.orders import IS_SALE, explode_order_lines
from tillhouse.operators.ranking import top_n
from tillhouse.sources.scratch import materialize

_SALES_AGGREGATES = {
    "total_orders": "count(*)",
    "unique_customers": "count(DISTINCT customer_id)",
    "total_quantity": "sum(units)",
    "total_revenue": sum_or_zero("revenue"),
}


def product_period_sales(
    placed_orders: DataFrame, grains: Sequence[str] = ("day", "week", "month", "year")
) -> DataFrame:
    """Return orders, customers, units and revenue per product and period, ranked by units. Ties share a rank.

    Ranking products directly would sort the whole catalog in a single task. The distinct unit counts are ranked
    instead and joined back: a period with n units sold has at most about sqrt(2n) distinct counts.
    """
    purchases = _aggregate_order_products(placed_orders).selectExpr(
        explode_periods("day", grains), "*"
    )
    period_keys = ["grain", "period_start"]
    sales = materialize(
        purchases.groupBy(*period_keys, "product_id").agg(*named(**_SALES_AGGREGATES))
    )
    ranks = (
        sales.groupBy(*period_keys, "total_quantity")
        .count()
        .selectExpr(
            *period_keys,
            "total_quantity",
            "1 + sum(count) OVER (PARTITION BY grain, period_start ORDER BY total_quantity DESC) - count AS sales_rank",
        )
    )
    return join_by_key(sales, ranks, [*period_keys, "total_quantity"])


def best_sellers(
    placed_orders: DataFrame, today: date, grain: str = "month", limit: int = 10
) -> DataFrame:
    """Return the top products by units sold from the start of the current day, week, month or year through today."""
    start_timestamp = f"timestamp_seconds(86400L * unix_date({period_start(date_literal(today), grain)}))"
    period_orders = placed_orders.where(
        f"created_at >= {start_timestamp} AND created_at < {timestamp_literal(today + DAY)}"
    )
    sales = (
        _aggregate_order_products(period_orders)
        .groupBy("product_id")
        .agg(*named(**_SALES_AGGREGATES))
    )
    return top_n(sales, "total_quantity DESC, product_id", limit)


def _aggregate_order_products(placed_orders: DataFrame) -> DataFrame:
    """Sum units and revenue per order and product."""
    lines = explode_order_lines(placed_orders, "customer_id", "created_at").where(
        IS_SALE
    )
    return lines.groupBy(
        "order_id", "product_id", "customer_id", *named(day=utc_date("created_at"))
    ).agg(*named(units="sum(quantity)", revenue="sum(unit_price * quantity)"))
