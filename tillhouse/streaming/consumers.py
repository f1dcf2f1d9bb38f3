"""Streaming consumers of service messages: fact capture, the email outbox and the catalog replica."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import capture, catalog, notifications
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.envelopes import encode_envelopes
from tillhouse.sources.schemas import FACT_TYPES
from tillhouse.sources.tables import (
    DEFAULT_BUCKETS,
    DEFAULT_GRAIN,
    Table,
    partition_by_bucket,
    partition_by_period,
)
from tillhouse.streaming.runtime import (
    DEFAULT_INTERVAL,
    Appends,
    drop_repeats,
    start_foreach_batch,
)


def start_capture(
    messages: DataFrame,
    folder: str,
    *,
    grain: str = DEFAULT_GRAIN,
    interval: str | None = DEFAULT_INTERVAL,
    horizon: str | None = None,
) -> Appends:
    """Append bus messages to one fact table per event type, routing invalid messages to ``dead_letters``."""
    streams = {}
    for event_type in FACT_TYPES:
        captured_df = capture.capture_facts(
            _deduplicate_messages(
                messages.where(capture.is_captured_as(event_type)), horizon
            )
        )
        streams[event_type] = capture.select_facts_by_type(
            captured_df, event_type
        ), partition_by_period("event_timestamp", grain)
    rejected_df = _deduplicate_messages(
        capture.dead_letters(capture.capture_facts(messages)), horizon
    )
    return Appends(
        {
            **streams,
            "dead_letters": (rejected_df, partition_by_period("sent_at", grain)),
        },
        folder,
        interval,
    )


def start_forwarding(
    fact_tables: Appends,
    folder: str,
    *,
    grain: str = DEFAULT_GRAIN,
    interval: str | None = DEFAULT_INTERVAL,
) -> Appends:
    """Serialize the facts written by ``start_capture`` as JSON and append them to ``envelopes``.

    This runs as a separate query, so a failure does not stop capture, and forwarding catches up on restart.
    """
    envelopes_df = union_by_name(
        encode_envelopes(
            fact_tables.read(event_type, as_stream=True),
            event_type,
            "message_id",
            "event_timestamp",
        )
        for event_type in FACT_TYPES
    )
    return Appends(
        {"envelopes": (envelopes_df, partition_by_period("event_timestamp", grain))},
        folder,
        interval,
    )


def start_outbox(
    messages: DataFrame,
    folder: str,
    *,
    grain: str = DEFAULT_GRAIN,
    interval: str | None = DEFAULT_INTERVAL,
    horizon: str | None = None,
) -> Appends:
    """Queue an email in ``notifications`` per order and payment result; invalid messages go to ``dead_letters``."""
    drafts_df = notifications.build_notification_drafts(messages)
    pending_df = drop_repeats(
        notifications.pending_notifications(drafts_df),
        ["message_id"],
        "created_at",
        horizon,
    )
    return Appends(
        {
            "notifications": (pending_df, partition_by_period("created_at", grain)),
            "dead_letters": (
                _deduplicate_messages(capture.dead_letters(drafts_df), horizon),
                partition_by_period("sent_at", grain),
            ),
        },
        folder,
        interval,
    )


def start_replica(
    changes: DataFrame,
    folder: str,
    *,
    buckets: int = DEFAULT_BUCKETS,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a replica of the product catalog from change events that may arrive out of order.

    A late-arriving delete can turn any subsequent update into the change that created the product, so the latest
    state alone is not enough. A compacted change history is stored alongside the replica. Both tables are
    hash-partitioned by product into ``buckets``, and each micro-batch reads and rewrites only the affected buckets.
    """
    partitioning = partition_by_bucket("product_id", buckets=buckets)
    history, replica = (
        Table(changes.sparkSession, folder, name, partitioning)
        for name in ("changes", "replica")
    )

    def apply_changes(batch_df: DataFrame) -> None:
        affected_buckets = partitioning.touched_by(batch_df)
        combined_df = (
            batch_df.unionByName(history.read(affected_buckets))
            if history.exists
            else batch_df
        )
        history.replace_partitions(catalog.compact_changes(combined_df))
        replica.replace_partitions(
            catalog.catalog_replica(history.read(affected_buckets)),
            even_if_empty=affected_buckets,
        )

    return start_foreach_batch(
        changes.where(catalog.IS_VALID_CHANGE_TYPE), apply_changes, folder, interval
    )


def read_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current state of the catalog replica maintained by ``start_replica``."""
    return Table(spark, folder, "replica").read()


def _deduplicate_messages(messages: DataFrame, horizon: str | None) -> DataFrame:
    return drop_repeats(messages, ["message_id"], "sent_at", horizon)
