"""Metrics computed from the silver sales table.

Windows and arrays here operate on daily or monthly aggregates, so their size is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from tillhouse.functions.columns import named
from tillhouse.functions.money import divide_or_null, divide_or_zero, total, sum_or_zero
from tillhouse.functions.times import (
    DAY,
    explode_periods,
    timestamp_literal,
    utc_date,
    utc_period_start,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.readers import create_local_dataframe
from tillhouse.sources.scratch import materialize


def sales_kpis(
    sales: DataFrame, dimensions: Sequence[str] = ("region", "payment_method")
) -> DataFrame:
    """Compute revenue, order count and weighted average order value per string dimension and overall.

    The overall row is returned even when there are no sales.
    """
    aggregated = sales.groupBy(*dimensions).agg(
        *named(orders="count(*)", revenue="sum(total_amount)")
    )
    stack_args = ", ".join(
        [
            "'all', string(NULL)",
            *(f"'{dimension}', {dimension}" for dimension in dimensions),
        ]
    )
    unpivoted = aggregated.selectExpr(
        f"stack({len(dimensions) + 1}, {stack_args}) AS (dimension, dimension_value)",
        "*",
    )
    default_overall = create_local_dataframe(
        sales.sparkSession, [("all", 0)], "dimension string, orders bigint"
    )
    return (
        union_by_name([unpivoted, default_overall])
        .groupBy("dimension", "dimension_value")
        .agg(
            *named(
                order_count="sum(orders)",
                total_revenue=total("revenue"),
                average_order_value=divide_or_null("sum(revenue)", "sum(orders)"),
            )
        )
    )


def daily_sales(sales: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate order count and revenue by UTC date and any ``group_by`` columns, omitting dates without sales."""
    return sales.groupBy(*group_by, *named(sale_date=utc_date("sale_timestamp"))).agg(
        *named(order_count="count(*)", revenue=total("total_amount"))
    )


def revenue_to_date(sales: DataFrame) -> DataFrame:
    """Return daily revenue with month-to-date and year-to-date totals."""
    year = "year(sale_date)"
    return daily_sales(sales).select(
        "sale_date",
        "revenue",
        *named(
            revenue_mtd=f"sum(revenue) OVER (PARTITION BY {year}, month(sale_date) ORDER BY sale_date)",
            revenue_ytd=f"sum(revenue) OVER (PARTITION BY {year} ORDER BY sale_date)",
        ),
    )


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Roll up daily order counts and revenue into one table with day, week and month grains."""
    periods = daily_sales(sales).selectExpr(
        explode_periods("sale_date", ("day", "week", "month")), "*"
    )
    return periods.groupBy("grain", "period_start").agg(
        *named(order_count="sum(order_count)", revenue=total("revenue"))
    )


def with_growth(rollup: DataFrame) -> DataFrame:
    """Add period-over-period revenue growth, which is 0 if the previous calendar period had no sales."""
    window = "OVER (PARTITION BY grain ORDER BY period_start)"
    prior_period_start = (
        "if(grain = 'day', period_start - 1, trunc(period_start - 1, grain))"
    )
    prior_revenue = f"if(lag(period_start) {window} = {prior_period_start}, lag(revenue) {window}, NULL)"
    growth = divide_or_zero("revenue - prior_revenue", "prior_revenue")
    return rollup.select("*", *named(prior_revenue=prior_revenue)).select(
        "*", *named(growth=growth)
    )


def revenue_anomalies(
    sales: DataFrame, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Flag anomalies in each region's daily revenue by z-score against a trailing baseline.

    Days without sales count as zero revenue.
    """
    daily = materialize(daily_sales(sales, "region"))
    date_spine = daily.selectExpr("sequence(min(sale_date), max(sale_date))").scalar()
    regions = daily.select("region").distinct().withColumn("calendar", date_spine)
    gap_filled = union_by_name(
        [daily, regions.selectExpr("region", "explode(calendar) AS sale_date")]
    )
    daily_revenue = gap_filled.groupBy("region", "sale_date").agg(
        *named(revenue=sum_or_zero("revenue"))
    )
    window = f"OVER (PARTITION BY region ORDER BY sale_date ROWS BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    has_baseline = f"count(*) {window} = {baseline_days}"
    z_score = divide_or_null("revenue - baseline_mean", "baseline_stddev")
    return daily_revenue.select(
        "*",
        *named(
            baseline_mean=f"if({has_baseline}, double(sum(revenue) {window}) / {baseline_days}, NULL)",
            baseline_stddev=f"if({has_baseline}, stddev_samp(revenue) {window}, NULL)",
        ),
    ).select(
        "*",
        *named(
            z_score=z_score, is_anomaly=f"coalesce(abs({z_score}) > {threshold}, false)"
        ),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute the share of each first-purchase-month cohort that buys in each subsequent month."""
    months_since = named(months_since="int(months_between(month_start, cohort_month))")
    activity = (
        _assign_cohorts(sales)
        .groupBy("cohort_month", *months_since)
        .agg(*named(active_customers="count(*)"))
    )
    with_cohort_size = activity.selectExpr(
        "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return with_cohort_size.select(
        "*", *named(retention=divide_or_null("active_customers", "cohort_size"))
    )


def new_vs_returning(sales: DataFrame) -> DataFrame:
    """Aggregate monthly orders, revenue and customers, counting customers as new in their first purchase month."""
    return (
        _assign_cohorts(sales)
        .groupBy("month_start")
        .agg(*_summary_aggregates("month_start = cohort_month"))
    )


def period_summary(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Return the ``new_vs_returning`` metrics for an inclusive range of UTC dates as a single row."""
    if start > end:
        raise ValueError("the start lies after the end")
    in_range = f"sale_timestamp >= {timestamp_literal(start)}"
    customers = (
        sales.where(f"sale_timestamp < {timestamp_literal(end + DAY)}")
        .groupBy("customer_id")
        .agg(
            *named(
                orders=f"count_if({in_range})",
                revenue=f"sum(total_amount) FILTER (WHERE {in_range})",
                is_new=f"every({in_range})",
            )
        )
    )
    return customers.where("orders > 0").agg(*_summary_aggregates("is_new"))


def _assign_cohorts(sales: DataFrame) -> DataFrame:
    monthly = sales.groupBy(
        "customer_id", *named(month_start=utc_period_start("sale_timestamp", "month"))
    ).agg(*named(orders="count(*)", revenue="sum(total_amount)"))
    return monthly.selectExpr(
        "*", "min(month_start) OVER (PARTITION BY customer_id) AS cohort_month"
    )


def _summary_aggregates(is_new: str) -> list[Column]:
    return named(
        total_orders="coalesce(sum(orders), 0)",
        total_revenue=sum_or_zero("revenue"),
        average_order_value=divide_or_null("sum(revenue)", "sum(orders)"),
        total_customers="count(*)",
        new_customers=f"count_if({is_new})",
        returning_customers=f"count_if(NOT ({is_new}))",
    )
