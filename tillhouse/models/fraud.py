"""Score the risk that a payment will be refunded as fraud."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.functions.text import contains_ignore_case
from tillhouse.functions.times import timestamp_literal, seconds_between
from tillhouse.models.scoring import area_under_roc, fit_logistic_regression
from tillhouse.operators.keyed import first_per_key, join_by_key
from tillhouse.operators.payments import attempts_with_recent_activity
from tillhouse.sources.scratch import materialize

_HOURS_SINCE_FIRST_SEEN = f"{seconds_between('first_seen', 'occurred_at')} / 3600"
_TIME_OF_DAY_RADIANS = "2 * pi() * pmod(unix_seconds(occurred_at), 86400) / 86400"
_FEATURES = (
    "log1p(greatest(amount, 0))",
    "ln(attempts)",
    "log1p(failures)",
    f"log1p({_HOURS_SINCE_FIRST_SEEN})",
    "first_seen = occurred_at",
    "(first_completed < occurred_at) IS TRUE",
    "(first_fraud < occurred_at) IS TRUE",
    f"sin({_TIME_OF_DAY_RADIANS})",
    f"cos({_TIME_OF_DAY_RADIANS})",
)
_IS_FRAUD_REFUND = f"action = 'Refund' AND {contains_ignore_case('reason', 'fraud')}"


def score_fraud(payment_events: DataFrame, cutoff: date) -> DataFrame:
    """Return the fraud score and actual outcome of each payment created on or after the cut-off.

    Features are point-in-time as of payment creation: the amount, attempts and failures in the last hour, the user's
    tenure and prior completed or fraudulent payments, and the time of day. Training uses earlier payments, labelled
    only with the fraud refunds known by the cut-off.
    """
    create_events = payment_events.where("action = 'Create'").select(
        "payment_id", "event_id", "occurred_at", "amount"
    )
    first_creates = first_per_key(
        create_events, ["payment_id"], "occurred_at, event_id"
    )
    fraud_reports = (
        payment_events.where(_IS_FRAUD_REFUND)
        .groupBy("payment_id")
        .agg(*named(reported_at="min(occurred_at)"))
    )
    labelled = first_creates.join(fraud_reports, "payment_id", "left").select(
        "event_id", "amount", "reported_at"
    )
    user_history = payment_events.groupBy("user_id").agg(
        *named(
            first_seen="min(occurred_at)",
            first_completed="min(occurred_at) FILTER (WHERE action = 'Complete')",
            first_fraud=f"min(occurred_at) FILTER (WHERE {_IS_FRAUD_REFUND})",
        )
    )
    attempts = attempts_with_recent_activity(payment_events, timedelta(hours=1)).join(
        labelled, "event_id"
    )
    payments = materialize(join_by_key(attempts, user_history, ["user_id"]))

    cutoff_sql = timestamp_literal(cutoff)
    score = fit_logistic_regression(
        payments.where(f"occurred_at < {cutoff_sql}"),
        _FEATURES,
        f"(reported_at < {cutoff_sql}) IS TRUE",
    )
    return payments.where(f"occurred_at >= {cutoff_sql}").select(
        "payment_id",
        *named(
            created_at="occurred_at",
            amount="amount",
            is_fraud="reported_at IS NOT NULL",
            fraud_score=score,
        ),
    )


def fraud_quality(scores: DataFrame) -> DataFrame:
    """Return the ROC AUC of the fraud score and of an amount-only baseline."""
    return area_under_roc(scores, "is_fraud", "fraud_score", "coalesce(amount, 0)")
