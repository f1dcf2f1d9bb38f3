"""Machine learning plans. Those that predict an outcome also write and log an evaluation metric against a baseline."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import churn, forecasts, fraud, recommendations, segments
from tillhouse.plans.common import TODAY, resolve_output_dir, load_raw_tables
from tillhouse.sources.readers import read_raw
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

FORECAST_START = date(2026, 3, 2)


def customer_clusters(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_clusters(read_raw(spark, data_dir, "placed_orders"), today)


def product_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2026, 3, 1)
) -> DataFrame:
    """Recommend ten new products per customer, training on purchases and views before the cutoff."""
    return recommendations.recommend_products(
        *load_raw_tables(spark, data_dir, "placed_orders", "behaviour_events"), cutoff
    )


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2026, 2, 1),
    until: date = date(2026, 4, 1),
) -> DataFrame:
    """Predict each customer's probability of placing no order between `cutoff` and `until`."""
    predictions_df = churn.predict_churn(
        *load_raw_tables(spark, data_dir, "placed_orders", "behaviour_events"),
        cutoff,
        until,
    )
    return _write_predictions(predictions_df, churn.churn_quality, out_dir, "churn")


def fraud_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2026, 2, 15),
) -> DataFrame:
    """Score the fraud risk of each payment on or after the cutoff, using earlier fraud refunds as training labels."""
    scores_df = fraud.score_fraud(read_raw(spark, data_dir, "payment_events"), cutoff)
    return _write_predictions(scores_df, fraud.fraud_quality, out_dir, "fraud")


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = FORECAST_START,
) -> DataFrame:
    """Forecast each product's weekly demand over a four-week horizon, for restocking."""
    forecast_df = forecasts.forecast_demand(
        read_raw(spark, data_dir, "placed_orders"), start
    )
    return _write_predictions(
        forecast_df, forecasts.demand_quality, out_dir, "demand"
    ).drop("baseline_units")


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = FORECAST_START,
) -> DataFrame:
    """Forecast daily revenue over a four-week horizon."""
    forecast_df = forecasts.forecast_revenue(
        read_raw(spark, data_dir, "placed_orders"), start
    )
    return _write_predictions(
        forecast_df, forecasts.revenue_quality, out_dir, "revenue"
    ).drop("baseline_revenue")


def _write_predictions(
    predictions_df: DataFrame,
    measure: Callable[[DataFrame], DataFrame],
    out_dir: str | None,
    model: str,
) -> DataFrame:
    spark = predictions_df.sparkSession
    model_dir = f"{resolve_output_dir(spark, out_dir)}/models/{model}"
    saved_df = Table(spark, model_dir, "predictions").replace(predictions_df).read()
    metrics_row = (
        Table(spark, model_dir, "quality").replace(measure(saved_df)).read().first()
    )
    log.info("%s model: %s is %s, against %s for the baseline", model, *metrics_row)
    return saved_df
