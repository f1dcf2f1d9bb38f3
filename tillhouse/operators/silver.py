"""Bronze-to-silver transformations that produce one typed, validated and deduplicated table per event type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named, quoted
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.keyed import first_per_key
from tillhouse.sources.schemas import EVENT_FIELDS, EVENT_ID_FIELDS, SALES_TYPE

LANDING_COLUMNS = (
    "event_timestamp",
    "event_processed_utc_time",
    "partition_id",
    "event_enqueued_utc_time",
)

# Deduplication keeps the first row in this order. Only events read directly from the event log have a
# ``log_partition``; their ``event_id`` is a sequence number within that partition.
DEDUP_ORDER = "event_enqueued_utc_time, log_partition, event_id"

IS_VALID_SALE = "total_amount > 0 AND order_id IS NOT NULL AND customer_id IS NOT NULL AND sale_timestamp IS NOT NULL"


@dataclass(frozen=True)
class SilverTable:
    """A silver table's mapping from bronze, and the measure column checked for nulls in its quality report."""

    name: str
    event_type: str
    measure: str
    extra_keys: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        """The name of the entity ID column for this event type."""
        return EVENT_ID_FIELDS[self.event_type]

    @property
    def keys(self) -> list[str]:
        """The deduplication key columns."""
        return [self.id_column, *self.extra_keys, "event_timestamp"]

    @property
    def columns(self) -> list[str]:
        """The table's columns, in order."""
        return [
            *(self.renamed.get(name, name) for name in EVENT_FIELDS[self.event_type]),
            *LANDING_COLUMNS,
        ]


ORDERS = SilverTable("orders", "OrderEvent", "total_amount")
PAYMENTS = SilverTable("payments", "PaymentEvent", "amount")
PRODUCTS = SilverTable(
    "products",
    "ProductEvent",
    "price",
    renamed={"name": "product_name", "event_type": "product_event_type"},
)
INVENTORY = SilverTable(
    "inventory",
    "InventoryEvent",
    "quantity_after",
    ("order_id",),
    {"event_type": "inventory_event_type"},
)
SILVER_TABLES = (ORDERS, PAYMENTS, PRODUCTS, INVENTORY)


def select_valid_events(bronze: DataFrame, table: SilverTable) -> DataFrame:
    """Cast the table's events to its schema and drop null IDs, keeping duplicates and their tie-breaker columns."""
    fields = _cast_declared_fields(bronze, EVENT_FIELDS[table.event_type])
    columns = named(
        **{table.renamed.get(name, name): expr for name, expr in fields.items()}
    )
    log_partition = named(
        log_partition=(
            "log_partition" if "log_partition" in bronze.columns else "bigint(NULL)"
        )
    )
    events = bronze.where(f"event_type = {quoted(table.event_type)}").select(
        *columns, *LANDING_COLUMNS, *log_partition, "event_id"
    )
    return events.where(f"{table.id_column} IS NOT NULL")


def deduplicate_events(events: DataFrame, table: SilverTable) -> DataFrame:
    """Deduplicate valid events on the table's keys, keeping the first in ``DEDUP_ORDER``."""
    return first_per_key(events, table.keys, DEDUP_ORDER)


def build_silver_table(bronze: DataFrame, table: SilverTable) -> DataFrame:
    """Build a silver table by casting, validating and deduplicating its bronze events."""
    return deduplicate_events(select_valid_events(bronze, table), table).drop(
        "log_partition", "event_id"
    )


def clean_sales(
    bronze: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the first valid sale ingested for each order.

    ``extra_fields`` maps fields added through schema evolution to their data types.
    """
    fields = _cast_declared_fields(
        bronze, {**EVENT_FIELDS[SALES_TYPE], **(extra_fields or {})}
    )
    sales = bronze.where(f"event_type = {quoted(SALES_TYPE)}").select(
        *named(
            order_id=fields.pop("order_id"), sale_timestamp="event_timestamp", **fields
        ),
        "event_processed_utc_time",
        "event_id",
    )
    deduplicated = first_per_key(
        sales.where(IS_VALID_SALE), ["order_id"], "event_processed_utc_time, event_id"
    )
    return deduplicated.drop("event_processed_utc_time", "event_id")


def quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, null IDs and null measures for each named silver table, scanning each once."""
    return union_by_name(
        tables[table.name].agg(
            *named(
                table_name=quoted(table.name),
                total_rows="count(*)",
                null_ids=f"count_if({table.id_column} IS NULL)",
                null_measures=f"count_if({table.measure} IS NULL)",
            )
        )
        for table in SILVER_TABLES
        if table.name in tables
    )


def row_counts(
    tables: Mapping[str, DataFrame], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows in each named table, optionally grouped by columns common to all of them."""
    return union_by_name(
        df.groupBy(*group_by)
        .count()
        .selectExpr(f"{quoted(name)} AS table_name", *group_by, "count AS row_count")
        for name, df in tables.items()
    )


def _cast_declared_fields(
    bronze: DataFrame, field_types: Mapping[str, str]
) -> dict[str, str]:
    """Build SQL expressions that cast each ``data`` field to its declared type.

    The result is null if the cast fails or the field is missing from the bronze schema.
    """
    existing_fields = bronze.schema["data"].dataType.names
    return {
        name: f"try_cast({f'data.{name}' if name in existing_fields else 'NULL'} AS {data_type})"
        for name, data_type in field_types.items()
    }
