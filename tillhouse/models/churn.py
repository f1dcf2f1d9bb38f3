"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.functions.times import date_literal, timestamp_literal, utc_date
from tillhouse.models.scoring import area_under_roc, fit_logistic_regression
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import materialize

_RECENT_WINDOW = timedelta(days=60)
_FEATURES = (
    "log1p(recency_days)",
    "log1p(idle_days)",
    "log1p(order_days)",
    "log1p(active_days)",
)


def predict_churn(
    placed_orders: DataFrame, behaviour: DataFrame, cutoff: date, until: date
) -> DataFrame:
    """Return each existing buyer's probability of not ordering in ``[cutoff, until)``, with the actual outcome.

    The model is trained on the preceding period of the same length, whose labels are all known by the cut-off.
    Features count days, so duplicate rows do not affect the result.
    """
    if until <= cutoff:
        raise ValueError("the prediction must end after the cut-off")
    orders = placed_orders.where(
        f"customer_id IS NOT NULL AND created_at < {timestamp_literal(until)}"
    )
    visits = behaviour.where(f"event_time < {timestamp_literal(cutoff)}")
    daily_activity = (
        union_by_name(
            [
                orders.select(
                    "customer_id", *named(day=utc_date("created_at"), ordered="true")
                ),
                visits.select(
                    "customer_id", *named(day=utc_date("event_time"), ordered="false")
                ),
            ]
        )
        .groupBy("customer_id", "day")
        .agg(*named(ordered="any(ordered)"))
    )
    customers = materialize(
        daily_activity.groupBy("customer_id").agg(
            *named(
                earlier=_snapshot_sql(cutoff - (until - cutoff), cutoff),
                present=_snapshot_sql(cutoff, until),
            )
        )
    )

    def select_buyers(snapshot_col: str) -> DataFrame:
        return customers.select("customer_id", f"{snapshot_col}.*").where(
            "recency_days IS NOT NULL"
        )

    probability = fit_logistic_regression(
        select_buyers("earlier"), _FEATURES, "churned"
    )
    return select_buyers("present").select(
        "customer_id", "recency_days", "churned", *named(churn_probability=probability)
    )


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Return the ROC AUC of the churn probability and of a recency-only baseline."""
    return area_under_roc(predictions, "churned", "churn_probability", "recency_days")


def _snapshot_sql(cutoff: date, until: date) -> str:
    """Build a SQL aggregate for a customer's features as of ``cutoff`` and their churn label."""
    cutoff_sql = date_literal(cutoff)
    is_recent = f"day >= {date_literal(cutoff - _RECENT_WINDOW)} AND day < {cutoff_sql}"
    return f"""struct(
        datediff({cutoff_sql}, max(day) FILTER (WHERE ordered AND day < {cutoff_sql})) AS recency_days,
        datediff({cutoff_sql}, max(day) FILTER (WHERE day < {cutoff_sql})) AS idle_days,
        count_if(ordered AND {is_recent}) AS order_days,
        count_if({is_recent}) AS active_days,
        NOT any(ordered AND day >= {cutoff_sql} AND day < {date_literal(until)}) AS churned)"""
