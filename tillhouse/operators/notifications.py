"""Customer email notifications: outbox rows and delivery metrics. This module does not send emails."""

from pyspark.sql import DataFrame

from tillhouse.functions.columns import first_matching_label, named, is_in, quoted
from tillhouse.functions.money import divide_or_null
from tillhouse.functions.times import seconds_between
from tillhouse.sources.bus import payload_field_exprs, extract_payload

# Maps each message type that triggers an email to its notification type and subject prefix.
EMAIL_TEMPLATES = {
    "OrderCreated": ("ORDER_CONFIRMATION", "Order Confirmation"),
    "PaymentProcessed": ("PAYMENT_SUCCESS", "Payment Successful"),
    "PaymentFailed": ("PAYMENT_FAILED", "Payment Failed"),
}
TRIGGERS_EMAIL = is_in("message_type", EMAIL_TEMPLATES)


def build_notification_drafts(messages: DataFrame) -> DataFrame:
    """Return the bus messages that trigger an email, with notification fields and a ``rejection`` reason if invalid."""
    fields = payload_field_exprs("OrderCreated")
    type_conditions = {
        notification_type: f"message_type = {quoted(message_type)}"
        for message_type, (notification_type, _) in EMAIL_TEMPLATES.items()
    }
    subject_conditions = {
        prefix: f"message_type = {quoted(message_type)}"
        for message_type, (_, prefix) in EMAIL_TEMPLATES.items()
    }
    return extract_payload(messages.where(TRIGGERS_EMAIL)).select(
        *messages.columns,
        *named(
            notification_type=first_matching_label(type_conditions),
            order_id=fields["order_id"],
            user_id=f"if(message_type = 'OrderCreated', {fields['customer_id']}, NULL)",
            subject=f"concat({first_matching_label(subject_conditions)}, ' - Order #', {fields['order_id']})",
            rejection=first_matching_label(
                {
                    "unreadable_payload": "payload IS NULL",
                    "no_order": f"{fields['order_id']} IS NULL",
                }
            ),
        ),
    )


def pending_notifications(drafts: DataFrame) -> DataFrame:
    """Convert valid drafts to pending outbox rows."""
    return drafts.where("rejection IS NULL").selectExpr(
        "message_id",
        "notification_type",
        "order_id",
        "user_id",
        "subject",
        "'PENDING' AS status",
        "sent_at AS created_at",
    )


def notification_delivery(order_events: DataFrame) -> DataFrame:
    """Return sent and failed counts, success rate and mean queue-to-send latency per email type."""
    attempts = order_events.where("event_type IN ('EmailSent', 'EmailFailed')").select(
        "event_id",
        "email_type",
        *named(
            was_sent="event_type = 'EmailSent'",
            seconds=seconds_between("queued_at", "occurred_at"),
        ),
    )
    return (
        attempts.distinct()
        .groupBy("email_type")
        .agg(
            *named(
                sent="count_if(was_sent)",
                failed="count_if(NOT was_sent)",
                success_rate=divide_or_null("count_if(was_sent)", "count(*)"),
                mean_send_seconds="avg(seconds) FILTER (WHERE was_sent)",
            )
        )
    )
