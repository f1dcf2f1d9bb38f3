"""Silver-to-gold aggregations for the reporting marts.

The event marts count rows, not distinct entities, so an order with events at two timestamps counts twice. Null keys
form their own group, so every mart's totals reconcile with its silver table.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.columns import first_matching_label, named
from tillhouse.functions.money import (
    cast_to_money_total,
    divide_or_null,
    divide_money,
    total,
)
from tillhouse.functions.times import DAY, days_since, floor_timestamp, utc_date

# Minimum order count for each loyalty segment; all other customers are labelled "New".
SEGMENT_MINIMUM_ORDERS = {"VIP": 10, "Loyal": 5, "Repeat": 2}


class Measure(NamedTuple):
    """A formula over ``count``, ``sum``, ``min`` and ``max`` aggregates, all of which support partial aggregation."""

    formula: str
    parts: tuple[str, ...]


@dataclass(frozen=True)
class Mart:
    """An aggregation of a silver table. Call it to build the mart in one pass, or merge it from partial aggregates."""

    keys: Mapping[str, str]
    measures: Mapping[str, Measure]

    def __call__(self, rows: DataFrame) -> DataFrame:
        agg_exprs = {
            name: formula.format(*parts)
            for name, (formula, parts) in self.measures.items()
        }
        return rows.groupBy(*named(**self.keys)).agg(*named(**agg_exprs))

    def subtotals(
        self, rows: DataFrame, group_column: str, **extra_aggs: str
    ) -> DataFrame:
        """Compute each measure's partial aggregates and ``extra_aggs``, grouped by ``group_column`` and the keys."""
        agg_exprs = {
            f"{name}_{index}": part
            for name, (_, parts) in self.measures.items()
            for index, part in enumerate(parts)
        }
        return rows.groupBy(group_column, *named(**self.keys)).agg(
            *named(**agg_exprs, **extra_aggs)
        )

    def combined(self, subtotals: DataFrame) -> DataFrame:
        """Merge partial aggregates into the final mart."""

        def build_merge_exprs(name: str, parts: tuple[str, ...]) -> list[str]:
            merge_functions = (
                part.partition("(")[0].replace("count", "sum") for part in parts
            )
            return [
                f"{function}({name}_{index})"
                for index, function in enumerate(merge_functions)
            ]

        agg_exprs = {
            name: formula.format(*build_merge_exprs(name, parts))
            for name, (formula, parts) in self.measures.items()
        }
        return subtotals.groupBy(*self.keys).agg(*named(**agg_exprs))


def _identity_mapping(*names: str) -> dict[str, str]:
    return dict(zip(names, names))


def _simple_measure(agg_expr: str) -> Measure:
    return Measure("{}", (agg_expr,))


def _sum_measure(column: str) -> Measure:
    return Measure(cast_to_money_total("{}"), (f"sum({column})",))


def _mean_measure(column: str) -> Measure:
    return Measure(divide_money("{0}", "{1}"), (f"sum({column})", f"count({column})"))


_ROW_COUNT = _simple_measure("count(*)")
_EVENT_DAY_START = floor_timestamp("event_timestamp", DAY)

# Orders, revenue and items per UTC day; ``order_date`` is the timestamp at the start of the day.
daily_orders = Mart(
    {"order_date": _EVENT_DAY_START},
    {
        "total_orders": _ROW_COUNT,
        "total_revenue": _sum_measure("total_amount"),
        "avg_order_value": _mean_measure("total_amount"),
        "total_items": _simple_measure("sum(item_count)"),
        "avg_items_per_order": _mean_measure("item_count"),
    },
)

order_status = Mart(
    _identity_mapping("status"),
    {
        "order_count": _ROW_COUNT,
        "total_amount": _sum_measure("total_amount"),
        "avg_amount": _mean_measure("total_amount"),
    },
)

# Orders, lifetime value and items per customer, regardless of order status.
customer_metrics = Mart(
    _identity_mapping("customer_id"),
    {
        "total_orders": _ROW_COUNT,
        "lifetime_value": _sum_measure("total_amount"),
        "avg_order_value": _mean_measure("total_amount"),
        "total_items_purchased": _simple_measure("sum(item_count)"),
    },
)

# Catalog event counts and price statistics per product, with one row per historical name and category combination.
product_performance = Mart(
    _identity_mapping("product_id", "product_name", "category"),
    {
        "event_count": _ROW_COUNT,
        "avg_price": _mean_measure("price"),
        "min_price": _simple_measure("min(price)"),
        "max_price": _simple_measure("max(price)"),
    },
)

category_performance = Mart(
    _identity_mapping("category"),
    {"product_count": _ROW_COUNT, "avg_price": _mean_measure("price")},
)

payment_metrics = Mart(
    _identity_mapping("status", "payment_method"),
    {
        "payment_count": _ROW_COUNT,
        "total_amount": _sum_measure("amount"),
        "avg_amount": _mean_measure("amount"),
    },
)

# Payment counts and amounts per UTC day and status, without currency conversion.
daily_payments = Mart(
    {"payment_date": _EVENT_DAY_START, "status": "status"},
    {
        "payment_count": _ROW_COUNT,
        "total_amount": _sum_measure("amount"),
    },
)

# Stock event count, net quantity change and reported stock levels per product.
inventory_summary = Mart(
    _identity_mapping("product_id"),
    {
        "transaction_count": _ROW_COUNT,
        "total_quantity_change": _simple_measure("sum(quantity_change)"),
        "avg_quantity_after": _mean_measure("quantity_after"),
        "min_quantity": _simple_measure("min(quantity_after)"),
        "max_quantity": _simple_measure("max(quantity_after)"),
    },
)


def daily_sales_summary(sales: DataFrame) -> DataFrame:
    """Aggregate sales by UTC date, region and payment method."""
    return sales.groupBy(
        *named(sale_date=utc_date("sale_timestamp")), "region", "payment_method"
    ).agg(
        *named(
            order_count="count(*)",
            total_revenue=total("total_amount"),
            total_tax=total("tax_amount"),
            average_order_value=divide_or_null("sum(total_amount)", "count(*)"),
            total_items_sold="sum(item_count)",
        )
    )


def customer_segments(sales: DataFrame, today: date) -> DataFrame:
    """Compute each customer's lifetime value, first and last order times, and loyalty segment."""
    segment_conditions = {
        segment: f"count(*) >= {min_orders}"
        for segment, min_orders in SEGMENT_MINIMUM_ORDERS.items()
    }
    return sales.groupBy("customer_id").agg(
        *named(
            total_orders="count(*)",
            lifetime_value=total("total_amount"),
            average_order_value=divide_or_null("sum(total_amount)", "count(*)"),
            first_order_at="min(sale_timestamp)",
            last_order_at="max(sale_timestamp)",
            days_since_first_order=days_since("min(sale_timestamp)", today),
            days_since_last_order=days_since("max(sale_timestamp)", today),
            customer_segment=first_matching_label(segment_conditions, "New"),
        )
    )
