"""Streaming ingestion and cleaning of the event log into bronze, typed and silver tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import named, is_in, quoted
from tillhouse.operators.silver import SILVER_TABLES, select_valid_events
from tillhouse.sources.envelopes import (
    IS_VALID,
    MESSAGE_COLUMNS,
    to_bronze,
    decode_envelopes,
    get_fact_column_mapping,
    parse_typed_events,
)
from tillhouse.sources.schemas import FACT_TYPES, RAW_SCHEMAS
from tillhouse.sources.tables import DEFAULT_GRAIN, partition_by_period
from tillhouse.streaming.runtime import DEFAULT_INTERVAL, Appends, drop_repeats, start

_LANDED_SCHEMA = f"""
    event_timestamp timestamp, {RAW_SCHEMAS['hub_messages']}, unusual_type string, landed_at timestamp,
    layer string, event_type string, year int, month int, day int"""

# Event types that may be invalid directory names share a fallback partition; ``unusual_type`` keeps the original.
_IS_PARTITION_SAFE_TYPE = r"event_type RLIKE r'\A(?!_)\p{Print}{1,64}\z'"
_FALLBACK_PARTITION = "_unusual"


def start_bronze(
    messages: DataFrame, base_dir: str, *, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Land valid raw messages in ``messages/layer=bronze`` and invalid ones in ``messages/layer=rejects``.

    Valid messages are partitioned by event type and UTC day. Both layers are plain Parquet written by a single sink,
    so each message is parsed once and always ends up in one of them. Set rate limits on the stream's reader.
    """
    landed_df = decode_envelopes(messages).withColumns(
        {
            "layer": expr(f"if({IS_VALID}, 'bronze', 'rejects')"),
            "landed_at": current_timestamp(),
            "unusual_type": expr(f"if({_IS_PARTITION_SAFE_TYPE}, NULL, event_type)"),
            "event_type": expr(
                f"if({IS_VALID}, if({_IS_PARTITION_SAFE_TYPE}, event_type, '{_FALLBACK_PARTITION}'), NULL)"
            ),
        }
    )
    writer = landed_df.writeStream.format("parquet").partitionBy(
        "layer", "event_type", "year", "month", "day"
    )
    return start(
        messages.sparkSession,
        writer.option("path", f"{base_dir}/messages"),
        base_dir,
        interval,
    )


def read_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the messages rejected by ``start_bronze``, in their original form."""
    return _read_layer(spark, base_dir, "rejects").select(*MESSAGE_COLUMNS)


def read_bronze(
    spark: SparkSession, base_dir: str, event_types: Sequence[str] | None = None
) -> DataFrame:
    """Read the valid messages landed by ``start_bronze``, pruning partitions by ``event_types`` if given."""
    landed_df = _read_layer(spark, base_dir, "bronze")
    event_type_expr = "coalesce(unusual_type, event_type)"
    if event_types is not None:
        landed_df = landed_df.where(
            is_in("event_type", [*event_types, _FALLBACK_PARTITION])
        )
        landed_df = landed_df.where(is_in(event_type_expr, event_types))
    return landed_df.select(
        *named(event_type=event_type_expr),
        "event_timestamp",
        "year",
        "month",
        "day",
        *MESSAGE_COLUMNS,
    )


def stream_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the valid messages landed by ``start_bronze`` as a stream with the bronze table schema."""
    landed_df = (
        spark.readStream.schema(_LANDED_SCHEMA)
        .parquet(f"{base_dir}/messages")
        .where("layer = 'bronze'")
    )
    return to_bronze(landed_df)


def start_routing(
    messages: DataFrame,
    base_dir: str,
    *,
    grain: str = DEFAULT_GRAIN,
    interval: str | None = DEFAULT_INTERVAL,
) -> Appends:
    """Route order, payment, product and inventory messages to typed tables named after their event types."""
    partitioning = partition_by_period("event_timestamp", grain)
    return Appends(
        {
            event_type: (_select_events_of_type(messages, event_type), partitioning)
            for event_type in FACT_TYPES
        },
        base_dir,
        interval,
    )


def start_silver(
    bronze_df: DataFrame,
    base_dir: str,
    *,
    grain: str = DEFAULT_GRAIN,
    interval: str | None = DEFAULT_INTERVAL,
) -> Appends:
    """Deduplicate bronze events, keeping the first occurrence, and append them to the four silver tables.

    Events with null timestamps are retained and a watermark could never expire them, so this stream has no horizon.
    If the state would grow too large, use ``jobs.incremental.load_silver``, which does the same without state.
    """
    streams = {}
    for spec in SILVER_TABLES:
        *id_columns, time_column = spec.keys
        deduplicated_df = drop_repeats(
            select_valid_events(bronze_df, spec).select(*spec.columns),
            id_columns,
            time_column,
        )
        streams[spec.name] = deduplicated_df, partition_by_period(time_column, grain)
    return Appends(streams, base_dir, interval)


def _read_layer(spark: SparkSession, base_dir: str, layer: str) -> DataFrame:
    return (
        spark.read.schema(_LANDED_SCHEMA)
        .parquet(f"{base_dir}/messages")
        .where(f"layer = {quoted(layer)}")
    )


def _select_events_of_type(messages: DataFrame, event_type: str) -> DataFrame:
    # Pre-filter before parsing: a body can only match if it contains the type name or a Unicode escape.
    candidates_df = messages.where(
        rf"contains(body, {quoted(event_type)}) OR contains(body, r'\u')"
    )
    return (
        parse_typed_events(candidates_df)
        .where(f"event_type = {quoted(event_type)}")
        .select(
            "event_type",
            "partition_id",
            "sequence_number",
            "event_timestamp",
            *get_fact_column_mapping(event_type),
        )
    )
