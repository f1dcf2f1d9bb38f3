"""Forecasts of daily revenue and of weekly demand per product.

Spark aggregates orders to daily totals. Only that time series is collected to the driver, to fit a nine-parameter
model. All per-product computation stays distributed.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.functions.money import cast_to_money_total, divide_or_null, sum_or_zero
from tillhouse.functions.times import DAY, date_literal, days_since, timestamp_literal
from tillhouse.models.scoring import compute_forecast_error
from tillhouse.operators.orders import IS_SALE, explode_order_lines, deduplicate_orders
from tillhouse.sources.readers import create_local_dataframe
from tillhouse.sources.scratch import materialize

# Half-lives in days of the recency weights, for the overall trend and for each product's share of sales.
_TREND_HALF_LIFE = 56
_SHARE_HALF_LIFE = 35
# Tukey's biweight gives no weight to errors beyond this many median absolute errors.
_OUTLIER_LIMIT = 7.0
_FIT_ITERATIONS = 12
# Regularisation: a slope of 1 costs as much as one residual of this size, and each weekday factor has a prior worth
# this fraction of an average day.
_SLOPE_PENALTY = 10.0
_FACTOR_PRIOR_DAYS = 0.05


def forecast_revenue(
    placed_orders: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily revenue from ``start``, with the historical daily mean as the baseline."""
    orders = deduplicate_orders(placed_orders, "created_at", "total_amount")
    daily_revenue = materialize(
        orders.groupBy(*named(age=days_since("created_at", start))).agg(
            *named(revenue=sum_or_zero("total_amount"))
        )
    )
    history = dict(
        daily_revenue.where("age > 0").selectExpr("age", "double(revenue)").collect()
    )
    daily_mean = sum(history.values()) / max(history, default=1)
    forecasts = [
        (-days_ahead, value)
        for days_ahead, value in enumerate(extrapolate_daily_totals(history, days))
    ]
    forecast_df = create_local_dataframe(
        placed_orders.sparkSession, forecasts, "age int, forecast double"
    )
    return forecast_df.join(
        daily_revenue.where(f"age BETWEEN {1 - days} AND 0"), "age", "left"
    ).select(
        *named(
            forecast_date=f"{date_literal(start)} - age",
            actual_revenue=cast_to_money_total("coalesce(revenue, 0)"),
            forecast_revenue="forecast",
            baseline_revenue=f"{daily_mean}D",
        )
    )


def revenue_quality(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error of the revenue forecast and of its baseline."""
    return compute_forecast_error(
        forecasts,
        "mean_absolute_error",
        "actual_revenue",
        "forecast_revenue",
        "baseline_revenue",
    )


def forecast_demand(placed_orders: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Return forecast and actual weekly units per product sold before ``start``, with the prior week as the baseline.

    Most products sell too rarely to fit an individual trend, so the forecast is top-down: total demand is forecast
    and then allocated by each product's recency-weighted share of past sales.
    """
    orders = placed_orders.where(
        f"created_at < {timestamp_literal(start + 7 * weeks * DAY)}"
    )
    lines = explode_order_lines(orders, "created_at").where(IS_SALE)
    daily_units = materialize(
        lines.groupBy("product_id", *named(age=days_since("created_at", start))).agg(
            *named(units="sum(quantity)")
        )
    )
    history = dict(
        daily_units.where("age > 0")
        .groupBy("age")
        .agg(*named(units="sum(units)"))
        .collect()
    )
    weekly_totals = (
        extrapolate_daily_totals(history, 7 * weeks).reshape(weeks, 7).sum(axis=1)
    )
    min_age = min(history, default=1)
    weighted_total = sum(
        units * 0.5 ** ((age - min_age) / _SHARE_HALF_LIFE)
        for age, units in sorted(history.items())
    )

    def weekly_units_sql(from_age: int) -> str:
        return f"sum(if(age BETWEEN {from_age} AND {from_age + 6}, units, 0))"

    weighted_units_sql = f"sum(units * pow(0.5, (age - {min_age}) / {_SHARE_HALF_LIFE})) FILTER (WHERE age > 0)"
    products = daily_units.groupBy("product_id").agg(
        *named(
            share=divide_or_null(weighted_units_sql, f"{float(weighted_total)}D"),
            baseline_units=weekly_units_sql(1),
            actuals=f"array({', '.join(weekly_units_sql(-7 * week - 6) for week in range(weeks))})",
        )
    )
    per_week = products.where("share IS NOT NULL").selectExpr(
        "*", "posexplode(actuals) AS (week, actual_units)"
    )
    return per_week.select(
        "product_id",
        *named(
            week_start=f"{date_literal(start)} + 7 * week",
            actual_units="actual_units",
            forecast_units=f"share * array({', '.join(f'{units}D' for units in weekly_totals)})[week]",
            baseline_units="baseline_units",
        ),
    )


def demand_quality(forecasts: DataFrame) -> DataFrame:
    """Return the sum of squared errors of the demand forecast and of its baseline."""
    return compute_forecast_error(
        forecasts, "squared_error", "actual_units", "forecast_units", "baseline_units"
    )


def extrapolate_daily_totals(history: Mapping[int, float], days: int) -> np.ndarray:
    """Extrapolate daily totals, keyed by age in days (1 is yesterday), as a linear trend times a weekday factor.

    Missing days count as 0. The fit uses iteratively reweighted least squares to downweight outliers, so that sales
    events and outages do not distort it. Light regularisation keeps the slope near 0 and the factors near 1 when
    the history is too short to estimate them.
    """
    num_days = max(history, default=0)
    past = np.arange(-num_days, 0)
    values = np.array([max(history.get(-day, 0), 0) for day in past], dtype=float)
    if not values.any():
        return np.zeros(days)

    recency_weights = 0.5 ** (-past / _TREND_HALF_LIFE)
    weights, factors = recency_weights, np.ones(7)
    for _ in range(_FIT_ITERATIONS):
        design = (
            np.column_stack([np.ones(num_days), past])
            * (factors[past % 7] * np.sqrt(weights))[:, None]
        )
        penalised_design = np.vstack([design, [0, _SLOPE_PENALTY]])
        level, slope = np.linalg.lstsq(
            penalised_design, np.append(values * np.sqrt(weights), 0)
        )[0]
        trend = np.maximum(level + slope * past, 0)
        prior = _FACTOR_PRIOR_DAYS * values.mean()
        observed, expected = (
            np.bincount(past % 7, weights * series, 7) + prior
            for series in (values, trend)
        )
        factors = observed / expected
        errors = np.abs(values - trend * factors[past % 7])
        outlier_threshold = _OUTLIER_LIMIT * max(
            np.median(errors), 0.05 * values.mean()
        )
        weights = (
            recency_weights * np.maximum(1 - (errors / outlier_threshold) ** 2, 0) ** 2
        )
    future = np.arange(days)
    return np.maximum(level + slope * future, 0) * factors[future % 7]
