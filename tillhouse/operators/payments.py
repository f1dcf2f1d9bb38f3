"""Payment transformations: charges, lifecycle state, refunds and velocity checks."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.columns import is_not_true, first_matching_label, named, quoted
from tillhouse.functions.money import divide_or_null
from tillhouse.functions.text import (
    EMPTY_GUID,
    has_text,
    is_blank,
    contains_ignore_case,
)
from tillhouse.functions.times import to_micros, seconds_between
from tillhouse.operators.timelines import Timelines
from tillhouse.sources.scratch import materialize

_EVENT_SORT_KEY = "struct(occurred_at, event_id)"

# Payment attributes taken from the Create event.
_PAYMENT_COLUMNS = ("order_id", "user_id", "amount", "currency")


def payment_charges(placed_orders: DataFrame, currency: str = "USD") -> DataFrame:
    """Return one gateway charge, in cents, for each order with valid order and customer IDs and a non-negative total."""
    has_valid_ids = " AND ".join(
        f"{has_text(column)} AND {column} != '{EMPTY_GUID}'"
        for column in ("order_id", "customer_id")
    )
    valid_orders = placed_orders.where(f"total_amount >= 0 AND {has_valid_ids}")
    charges = valid_orders.selectExpr(
        "order_id", "customer_id AS user_id", "total_amount AS amount"
    ).distinct()
    return charges.select(
        "*", *named(currency=quoted(currency), amount_minor="bigint(amount * 100)")
    )


def payment_states(payment_events: DataFrame) -> DataFrame:
    """Return the current state of each created payment and the number of events rejected as invalid transitions.

    The lifecycle is Pending -> Processing -> Completed -> Refunded. A pending or processing payment can be cancelled,
    and any payment that has not completed can fail, even if it has already failed.
    """
    is_valid_refund = (
        f"step = 'Refund' AND completed AND {_EVENT_SORT_KEY} > settled.place"
    )
    is_valid_failure = (
        f"step = 'Fail' AND NOT completed AND {_EVENT_SORT_KEY} > created"
    )
    is_transition = (
        "event_id IN (created.event_id, opened.place.event_id, settled.place.event_id)"
    )
    create_event_filter = "FILTER (WHERE event_id = created.event_id)"
    events = _with_status_transitions(payment_events).rows.where("created IS NOT NULL")
    return (
        events.selectExpr("*", "settled.step <=> 'Complete' AS completed")
        .groupBy("payment_id")
        .agg(
            *named(
                **{
                    column: f"max({column}) {create_event_filter}"
                    for column in _PAYMENT_COLUMNS
                },
                status=first_matching_label(
                    {
                        "Refunded": f"any({is_valid_refund})",
                        "Completed": "any(completed)",
                        "Failed": f"any({is_valid_failure})",
                        "Cancelled": "any(opened.step = 'Cancel' OR settled.step = 'Cancel')",
                        "Processing": "any(opened.step = 'Process')",
                    },
                    "Pending",
                ),
                created_at="max(created.occurred_at)",
                completed_at="max(settled.place.occurred_at) FILTER (WHERE completed)",
                failure_reason=f"max_by(reason, {_EVENT_SORT_KEY}) FILTER (WHERE {is_valid_failure})",
                refused_steps=f"count(*) - count_if({is_transition} OR {is_valid_failure}) - least(count_if({is_valid_refund}), 1)",
            )
        )
    )


def refund_decisions(payment_events: DataFrame) -> DataFrame:
    """Return the decision for each refund request, with the amount and gateway reason class if it was approved."""
    has_completed = f"settled.step = 'Complete' AND {_EVENT_SORT_KEY} > settled.place"
    refund_requests = (
        _with_status_transitions(payment_events)
        .lowest(
            refunded=f"if(step = 'Refund' AND {has_completed}, {_EVENT_SORT_KEY}, NULL)",
            charged="if(event_id = created.event_id, struct(amount, currency), NULL)",
        )
        .rows.where("action = 'Refund'")
    )
    is_approved = "event_id = refunded.event_id"
    reason_class = first_matching_label(
        {
            "duplicate": contains_ignore_case("reason", "duplicate"),
            "fraudulent": contains_ignore_case("reason", "fraud"),
        },
        "requested_by_customer",
    )
    return refund_requests.select(
        "event_id",
        "payment_id",
        *named(
            decision=first_matching_label(
                {
                    "not_found": is_not_true(f"{_EVENT_SORT_KEY} > created"),
                    "no_gateway_id": is_not_true(
                        f"opened.step = 'Process' AND {_EVENT_SORT_KEY} > opened.place"
                    ),
                    "not_completed": f"{is_not_true(has_completed)} OR {_EVENT_SORT_KEY} > refunded",
                    "no_reason": is_blank("reason"),
                },
                "refunded",
            ),
            refund_amount=f"if({is_approved}, charged.amount, NULL)",
            currency=f"if({is_approved}, charged.currency, NULL)",
            reason_class=f"if({is_approved}, {reason_class}, NULL)",
        ),
    )


def payment_health(states: DataFrame) -> DataFrame:
    """Return counts and mean processing time per status and failure reason, with overall success and refund rates."""
    status_metrics = materialize(
        states.groupBy("status", "failure_reason").agg(
            *named(
                payment_count="count(*)",
                mean_processing_seconds=f"avg({seconds_between('created_at', 'completed_at')})",
            )
        )
    )
    totals = status_metrics.selectExpr("""struct(
        sum(payment_count) AS payments,
        sum(if(status IN ('Completed', 'Refunded'), payment_count, 0)) AS succeeded,
        sum(if(status = 'Refunded', payment_count, 0)) AS refunded)""")
    return status_metrics.withColumn("overall", totals.scalar()).select(
        "status",
        "failure_reason",
        "payment_count",
        *named(
            share=divide_or_null("payment_count", "overall.payments"),
            mean_processing_seconds="mean_processing_seconds",
            success_rate=divide_or_null("overall.succeeded", "overall.payments"),
            refund_rate=divide_or_null("overall.refunded", "overall.succeeded"),
        ),
    )


def attempts_with_recent_activity(
    payment_events: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Return each payment attempt with the user's ``attempts`` and ``failures`` in the trailing window ending at it.

    Each event adds 1 to a running sum at its timestamp and subtracts 1 after ``window_duration``. An attempt reads
    the sum after all other changes at the same timestamp. This avoids a self-join on high-volume users' events.
    """
    deltas = payment_events.where("action IN ('Create', 'Fail')").selectExpr(
        "event_id",
        "payment_id",
        "user_id",
        "occurred_at",
        "action = 'Create' AS is_attempt",
        "explode(if(action = 'Create', array(1, -1, 0), array(1, -1))) AS change",
    )
    sort_exprs = [
        f"unix_micros(occurred_at) + if(change < 0, {to_micros(window_duration)}L, 0L)",
        "change = 0",
        "event_id",
    ]
    running_counts = Timelines.of(
        deltas, ["user_id"], sort_exprs, drop_repeats=True
    ).running_sums(
        attempts="if(is_attempt, change, 0)", failures="if(is_attempt, 0, change)"
    )
    return running_counts.rows.where("change = 0").drop("is_attempt", "change")


def velocity_checks(payment_events: DataFrame, min_attempts: int = 4) -> DataFrame:
    """Return the payment attempts whose user made at least ``min_attempts`` attempts in the trailing hour."""
    attempts = attempts_with_recent_activity(payment_events, timedelta(hours=1))
    flagged = attempts.where(f"attempts >= {min_attempts}")
    return flagged.withColumnsRenamed(
        {"attempts": "attempts_last_hour", "failures": "failures_last_hour"}
    )


def _with_status_transitions(payment_events: DataFrame) -> Timelines:
    """Annotate each event with when its payment was ``created``, left Pending (``opened``) and left Processing (``settled``).

    A payment never returns to an earlier status, so each transition is the first qualifying event after the previous
    transition. ``step`` is the action, or null if the event is missing a required gateway ID or reason.
    """
    validated_action = f"""CASE
        WHEN action = 'Process' AND {is_blank('gateway_id')} THEN NULL
        WHEN action IN ('Fail', 'Refund') AND {is_blank('reason')} THEN NULL
        ELSE action END"""
    payment_attributes = {
        column: f"if(action = 'Create', {column}, NULL)" for column in _PAYMENT_COLUMNS
    }
    events = payment_events.select(
        "payment_id",
        "occurred_at",
        "event_id",
        "action",
        "reason",
        *named(step=validated_action, **payment_attributes),
    )
    transition_struct = f"struct({_EVENT_SORT_KEY} AS place, step)"
    leaves_pending = (
        f"step IN ('Process', 'Fail', 'Cancel') AND {_EVENT_SORT_KEY} > created"
    )
    leaves_processing = (
        f"step IN ('Complete', 'Fail', 'Cancel') AND {_EVENT_SORT_KEY} > opened.place"
    )
    return (
        Timelines.of(
            events, ["payment_id"], ["occurred_at", "event_id"], drop_repeats=True
        )
        .lowest(created=f"if(step = 'Create', {_EVENT_SORT_KEY}, NULL)")
        .lowest(opened=f"if({leaves_pending}, {transition_struct}, NULL)")
        .lowest(
            settled=f"if(opened.step = 'Process' AND {leaves_processing}, {transition_struct}, NULL)"
        )
    )
