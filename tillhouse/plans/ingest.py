"""Plans for message ingestion and ingestion monitoring."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import named, quoted
from tillhouse.functions.money import MONEY_TYPE, cast_to_money_total
from tillhouse.functions.times import utc_date
from tillhouse.jobs import incremental
from tillhouse.jobs.refresh import GOLD_TABLES, register_gold_tables
from tillhouse.operators import capture, gold, monitoring, silver
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.common import (
    NOW,
    TODAY,
    load_silver_table,
    split_into_loads,
    resolve_output_dir,
)
from tillhouse.plans.lakehouse import lakehouse_refresh
from tillhouse.sources import bus, envelopes
from tillhouse.sources.readers import read_raw, stream_raw
from tillhouse.sources.schemas import FACT_TYPES
from tillhouse.sources.tables import Table
from tillhouse.streaming import consumers, ingest
from tillhouse.streaming.runtime import Appends, run_to_end

log = logging.getLogger(__name__)

# Enqueue-time cutoffs that split the event log into successive incremental loads.
LOG_LOAD_ENDS = (datetime(2026, 4, 4, tzinfo=UTC),)


def capture_facts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    forward: bool = True,
) -> DataFrame:
    """Stream bus messages into four fact tables, optionally forward them as JSON envelopes, and return the facts."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/facts"
    fact_tables = consumers.start_capture(
        stream_raw(spark, data_dir, "bus_messages"), output_path, interval=None
    ).run_to_end()
    if forward:
        try:
            consumers.start_forwarding(
                fact_tables, output_path, interval=None
            ).run_to_end()
        except Exception:
            log.exception(
                "the facts are stored but were not all forwarded; the next run catches up"
            )
    return _union_fact_tables(fact_tables).selectExpr(
        "message_id",
        "event_type",
        "event_timestamp",
        "order_id",
        "customer_id",
        "payment_id",
        "product_id",
        "coalesce(total_amount, amount, price) AS amount",
        "status",
        "item_count",
        "payment_method",
        "name",
        "category",
        "quantity_change",
        "quantity_after",
        "detail_type",
    )


def hub_to_bronze_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the event log into bronze, partitioned by type and day, quarantine invalid messages, and return bronze."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/landing"
    messages = stream_raw(
        spark, data_dir, "hub_messages", files_per_trigger=files_per_trigger
    )
    run_to_end(ingest.start_bronze(messages, output_path, interval=None))
    return ingest.read_bronze(spark, output_path)


def hub_to_gold_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    load_ends: Sequence[datetime] = LOG_LOAD_ENDS,
    database: str | None = None,
) -> DataFrame:
    """Incrementally load new event log messages into bronze, silver and gold, building the lake first if needed."""
    lake_dir = resolve_output_dir(spark, out_dir)
    if not all(Table(spark, lake_dir, f"gold/{name}").exists for name in GOLD_TABLES):
        lakehouse_refresh(spark, data_dir, lake_dir, database=None)
    for feed, messages in split_into_loads(
        stream_raw(spark, data_dir, "hub_messages"),
        "landing",
        "enqueued_time",
        load_ends,
    ):
        incremental.update_lakehouse(messages, lake_dir, feed=feed)
    if database:
        register_gold_tables(spark, f"{lake_dir}/gold", database)
    return union_by_name(_summarize_mart(spark, lake_dir, name) for name in GOLD_TABLES)


def route_events_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route the event log into four typed tables and return the union of their rows."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/routed"
    tables = ingest.start_routing(
        stream_raw(spark, data_dir, "hub_messages"), output_path, interval=None
    ).run_to_end()
    routed_df = _union_fact_tables(tables)
    return routed_df.select(*routed_df.drop("detail_type").columns, "detail_type")


def silver_dedup_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the bronze stream into the four silver tables and return the union of their rows."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/streamed_silver"
    tables = ingest.start_silver(
        stream_raw(spark, data_dir, "bronze_events"), output_path, interval=None
    ).run_to_end()
    return union_by_name(
        tables.read(table.name).select(
            *named(
                table_name=quoted(table.name),
                entity_id=table.id_column,
                inventory_order_id=(
                    "order_id" if table is silver.INVENTORY else "string(NULL)"
                ),
                event_timestamp="event_timestamp",
                measure=f"CAST({table.measure} AS {MONEY_TYPE})",
                event_enqueued_utc_time="event_enqueued_utc_time",
            )
        )
        for table in silver.SILVER_TABLES
    )


def notification_outbox_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue a pending email for each order and payment result on the bus, and return the outbox."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/outbox"
    tables = consumers.start_outbox(
        stream_raw(spark, data_dir, "bus_messages"), output_path, interval=None
    ).run_to_end()
    return tables.read("notifications")


def bus_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``OrderCreated`` bus messages, with or without an envelope, and explode them into typed order lines."""
    orders = bus.parse_typed_messages(
        read_raw(spark, data_dir, "bus_messages"), "OrderCreated"
    )
    header_columns = ("message_id", "order_id", "customer_id", "created_at")
    order_lines = orders.selectExpr(
        *header_columns, "posexplode(items) AS (offset, item)"
    )
    return order_lines.selectExpr(
        *header_columns, "offset + 1 AS line_number", "item.*"
    )


def capture_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bus messages rejected by fact capture, each with its rejection reason."""
    captured_df = capture.capture_facts(read_raw(spark, data_dir, "bus_messages"))
    return capture.dead_letters(captured_df).drop("body").distinct()


def daily_orders_with_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily orders mart from bronze plus the event log's raw JSON backlog in a single query."""
    backlog = envelopes.to_bronze(read_raw(spark, data_dir, "hub_messages"))
    all_events = union_by_name([read_raw(spark, data_dir, "bronze_events"), backlog])
    return gold.daily_orders(silver.build_silver_table(all_events, silver.ORDERS))


def ingest_health(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Report volume, freshness, ingestion lag and invalid events per expected event type."""
    return monitoring.ingest_health(read_raw(spark, data_dir, "bronze_events"), now)


def ingest_lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail percentiles of ingestion lag per event type and month."""
    return monitoring.lag_percentiles(read_raw(spark, data_dir, "bronze_events"))


def event_freshness(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the event count and latest event time for each silver table."""
    tables = {
        table.event_type: load_silver_table(spark, data_dir, table, lake_dir)
        for table in silver.SILVER_TABLES
    }
    return monitoring.event_freshness(tables)


def latest_events_by_type(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the latest raw messages per event type, with IDs and status extracted from the JSON."""
    return monitoring.latest_events(read_raw(spark, data_dir, "hub_messages"), count)


def bronze_retention_tiers(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Assign each event type and day to the hot, cool or archive storage tier."""
    return monitoring.retention_tiers(read_raw(spark, data_dir, "bronze_events"), today)


def _union_fact_tables(tables: Appends) -> DataFrame:
    return union_by_name(tables.read(event_type) for event_type in FACT_TYPES)


def _summarize_mart(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """Project a stored mart onto a common schema: up to three string keys, its row count and its first measure."""
    table = GOLD_TABLES[name]
    key_exprs = [
        utc_date(key) if key == table.date_column else key for key in table.build.keys
    ] + ["NULL", "NULL"]
    count_column, measure_column, *_ = table.build.measures
    return (
        Table(spark, lake, f"gold/{name}")
        .read()
        .select(
            *named(
                table_name=quoted(name),
                **{
                    f"key_{i + 1}": f"string({key})"
                    for i, key in enumerate(key_exprs[:3])
                },
                row_count=count_column,
                measure=cast_to_money_total(measure_column),
            )
        )
    )
