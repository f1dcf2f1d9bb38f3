"""Monitoring metrics for the raw feed: volume, freshness, ingestion lag, retention tiers and per-minute sales."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.columns import first_matching_label, named, is_in, quoted
from tillhouse.functions.money import divide_or_null, total
from tillhouse.functions.times import (
    date_literal,
    timestamp_literal,
    micros_between,
    utc_date,
    utc_period_start,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.sources.envelopes import extract_payload_fields
from tillhouse.sources.readers import create_local_dataframe
from tillhouse.sources.schemas import EVENT_ID_FIELDS, FACT_TYPES, SALES_TYPE

# Maps each preview column to the JSON path, under ``Data``, of a field that helps identify the event.
PREVIEW_JSON_PATHS = {
    "order_id": "OrderId",
    "payment_id": "PaymentId",
    "product_id": "ProductId",
    "status": "Status",
}

_LAG_MICROS = micros_between("event_enqueued_utc_time", "event_processed_utc_time")


def ingest_health(
    bronze: DataFrame, now: datetime, stale_after: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return volume, freshness, ingestion lag and invalid event counts per expected type, even if it has no rows."""
    event_id_cases = " ".join(
        f"WHEN '{event_type}' THEN data.{id_field}"
        for event_type, id_field in EVENT_ID_FIELDS.items()
    )
    processed_at = "event_processed_utc_time"
    metrics = (
        bronze.where(is_in("event_type", EVENT_ID_FIELDS))
        .groupBy("event_type")
        .agg(
            *named(
                events="count(*)",
                latest_event="max(event_timestamp)",
                last_hour=f"count_if({processed_at} > {timestamp_literal(now - timedelta(hours=1))} AND {processed_at} <= {timestamp_literal(now)})",
                mean_lag=f"avg({_LAG_MICROS})",
                unusable=f"count_if(event_timestamp IS NULL OR CASE event_type {event_id_cases} END IS NULL)",
                last_landed=f"max({processed_at})",
            )
        )
    )
    expected_types = create_local_dataframe(
        bronze.sparkSession,
        [(event_type,) for event_type in EVENT_ID_FIELDS],
        "event_type string",
    )
    return expected_types.join(metrics, "event_type", "left").select(
        "event_type",
        *named(
            event_count="coalesce(events, 0)",
            latest_event="latest_event",
            events_last_hour="coalesce(last_hour, 0)",
            mean_lag_seconds="mean_lag / 1e6",
            unusable_count="coalesce(unusable, 0)",
            is_empty="events IS NULL",
            is_stale=f"coalesce(last_landed < {timestamp_literal(now - stale_after)}, true)",
        ),
    )


def lag_percentiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return the p50, p95, p99 and maximum ingestion lag in microseconds per event type and month.

    Percentiles are approximate, with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = (
        f"percentile_approx({_LAG_MICROS}, array(0.5, 0.95, 0.99), {accuracy})"
    )
    month = named(month_start=utc_period_start("event_enqueued_utc_time", "month"))
    return bronze.groupBy("event_type", *month).agg(
        *named(
            event_count="count(*)",
            p50_lag=f"{percentiles}[0]",
            p95_lag=f"{percentiles}[1]",
            p99_lag=f"{percentiles}[2]",
            max_lag=f"max({_LAG_MICROS})",
        )
    )


def retention_tiers(
    bronze: DataFrame,
    today: date,
    cool_after_days: int = 30,
    archive_after_days: int = 90,
) -> DataFrame:
    """Assign a storage tier to each event type and date by age. Events without a timestamp use their enqueue time."""
    event_date = utc_date("coalesce(event_timestamp, event_enqueued_utc_time)")
    age_days = f"datediff({date_literal(today)}, event_date)"
    return (
        bronze.groupBy("event_type", *named(event_date=event_date))
        .count()
        .select(
            "event_type",
            "event_date",
            *named(
                age_days=age_days,
                tier=first_matching_label(
                    {
                        "archive": f"{age_days} > {archive_after_days}",
                        "cool": f"{age_days} > {cool_after_days}",
                    },
                    "hot",
                ),
                row_count="count",
            ),
        )
    )


def event_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the event count and latest event timestamp of each table. ``tables`` is keyed by event type."""
    return union_by_name(
        df.agg(
            *named(
                event_type=quoted(event_type),
                event_count="count(*)",
                latest_event="max(event_timestamp)",
            )
        )
        for event_type, df in tables.items()
    )


def latest_events(
    messages: DataFrame,
    limit: int = 10,
    event_types: tuple[str, ...] = FACT_TYPES,
    json_paths: Mapping[str, str] = PREVIEW_JSON_PATHS,
) -> DataFrame:
    """Return the latest raw messages of each event type, with the given fields extracted from the JSON payload."""
    events = extract_payload_fields(messages, event_types, json_paths)
    latest = top_n_per_key(
        events,
        ["event_type"],
        "event_timestamp DESC, partition_id, sequence_number",
        limit,
    )
    return latest.select(
        "event_type",
        "position",
        "event_timestamp",
        "partition_id",
        "sequence_number",
        *json_paths,
    )


def raw_sales(bronze: DataFrame) -> DataFrame:
    """Return the timestamp and total amount of every sales event that has a timestamp, including duplicates."""
    sales = bronze.where(
        f"event_type = {quoted(SALES_TYPE)} AND event_timestamp IS NOT NULL"
    )
    return sales.select("event_timestamp", "data.total_amount")


def sales_per_minute(sales: DataFrame) -> DataFrame:
    """Aggregate batch or streaming raw sales into revenue, order count and average order value per minute."""
    windowed = sales.groupBy(*named(minute="window(event_timestamp, '1 minute')")).agg(
        *named(
            revenue=total("total_amount"),
            order_count="count(*)",
            avg_order_value=divide_or_null("sum(total_amount)", "count(total_amount)"),
        )
    )
    return windowed.selectExpr(
        "minute.start AS minute_start", "revenue", "order_count", "avg_order_value"
    )
