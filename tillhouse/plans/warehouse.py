"""Plans for inventory, stock reservations and the product catalog."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import timestamp_literal
from tillhouse.jobs import warehouse
from tillhouse.operators import allocation, catalog, keyed, reservations, silver, stock
from tillhouse.plans.common import (
    CATALOG_EXPORT_TIME,
    NOW,
    load_silver_table,
    resolve_output_dir,
    load_raw_tables,
)
from tillhouse.sources.readers import read_raw, stream_raw
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DEFAULT_BUCKETS
from tillhouse.streaming import consumers, stock_alerts
from tillhouse.streaming.runtime import run_to_end


def check_reservations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each order independently for whether it can be fully reserved, and write the reservations."""
    orders, inventory = load_raw_tables(
        spark, data_dir, "placed_orders", "inventory_items"
    )
    return warehouse.reserve_stock(
        orders, inventory, f"{resolve_output_dir(spark, out_dir)}/reservations"
    )


def catalog_stock_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order line as reserved, failed, skipped or rolled back based on catalog stock."""
    return reservations.catalog_stock_outcomes(
        *load_raw_tables(spark, data_dir, "placed_orders", "products")
    )


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate limited stock to competing orders in FIFO order, without partial allocation or overselling."""
    return allocation.allocate_stock(
        *load_raw_tables(spark, data_dir, "placed_orders", "inventory_items")
    )


def fulfil_reservations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fulfil the open reservations of paid orders, and write the decremented inventory."""
    inputs = load_raw_tables(
        spark, data_dir, "stock_movements", "order_events", "inventory_items"
    )
    inventory = warehouse.fulfil_reservations(
        *inputs, f"{resolve_output_dir(spark, out_dir)}/fulfilment"
    )
    return inventory.select(
        "product_id",
        "holds_fulfilled",
        "units_fulfilled",
        "quantity_on_hand",
        "quantity_reserved",
    )


def restore_cancelled_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore stock still reserved by cancelled orders to the catalog, and return a per-product summary."""
    inputs = load_raw_tables(
        spark, data_dir, "placed_orders", "order_events", "stock_movements", "products"
    )
    return warehouse.restore_cancelled_stock(
        *inputs, f"{resolve_output_dir(spark, out_dir)}/restoration"
    )


def release_stale_holds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Release unpaid orders' reservations after a failed payment or expiry, and write the updated inventory."""
    inputs = load_raw_tables(
        spark, data_dir, "stock_movements", "order_events", "inventory_items"
    )
    return warehouse.release_stale_holds(
        *inputs, now, f"{resolve_output_dir(spark, out_dir)}/releases"
    )


def apply_adjustments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply manual stock adjustments in order, rejecting removals that exceed the available stock."""
    movements, inventory = load_raw_tables(
        spark, data_dir, "stock_movements", "inventory_items"
    )
    outcomes = warehouse.apply_adjustments(
        movements, inventory, f"{resolve_output_dir(spark, out_dir)}/adjustments"
    )
    return outcomes.drop("moved_at")


def init_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert a record into the inventory table for each newly created product."""
    changes, inventory = load_raw_tables(
        spark, data_dir, "product_changes", "inventory_items"
    )
    updated_inventory = warehouse.init_inventory(
        changes, inventory, resolve_output_dir(spark, out_dir)
    )
    return updated_inventory.drop("last_restocked_at", "updated_at")


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's running balances after every stock movement, and flag invalid balances."""
    return stock.stock_ledger(
        *load_raw_tables(spark, data_dir, "stock_movements", "inventory_items")
    )


def stock_status(
    spark: SparkSession,
    data_dir: str,
    *,
    level: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Return each inventory item's available stock, reorder flag and status badge."""
    return stock.stock_status(
        read_raw(spark, data_dir, "inventory_items"), level=level, name=name
    )


def low_stock_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Emit an alert when available stock falls to its reorder level, clear it on recovery, and return the alerts."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/stock_alerts"
    movements = stream_raw(spark, data_dir, "stock_movements")
    inventory = read_raw(spark, data_dir, "inventory_items")
    run_to_end(
        stock_alerts.start_stock_alerts(
            movements, inventory, output_path, buckets=buckets, interval=None
        )
    )
    return stock_alerts.read_stock_alerts(spark, output_path)


def reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest order quantities for items whose available closing stock is at or below their reorder level."""
    closing_stock = stock.closing_stock(
        *load_raw_tables(spark, data_dir, "stock_movements", "inventory_items")
    )
    return stock.reorder_suggestions(closing_stock)


def unstocked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products that have no inventory record and therefore cannot be reserved."""
    products, inventory = load_raw_tables(
        spark, data_dir, "products", "inventory_items"
    )
    active_products = products.where("is_active").select(
        "product_id", "name", "category", "stock_quantity"
    )
    return keyed.find_missing_keys(inventory, active_products, "product_id")


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly inventory turnover ratio per product."""
    return stock.inventory_turnover(
        *load_raw_tables(spark, data_dir, "stock_movements", "inventory_items")
    )


def reservation_health(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Summarize each day's reservations: outcome counts, mean hold duration and number expired."""
    return reservations.reservation_health(
        read_raw(spark, data_dir, "stock_movements"), now
    )


def saga_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order saga's compensation rate, stock restoration rate and mean restoration latency."""
    return reservations.saga_metrics(
        *load_raw_tables(
            spark, data_dir, "placed_orders", "order_events", "stock_movements"
        )
    )


def order_saga_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order, payment and warehouse records, returning one row per order and inconsistency."""
    inputs = load_raw_tables(
        spark,
        data_dir,
        "placed_orders",
        "order_events",
        "payment_events",
        "stock_movements",
    )
    return reservations.find_saga_inconsistencies(*inputs)


def catalog_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: datetime = CATALOG_EXPORT_TIME,
) -> DataFrame:
    """Merge the product changes made since the export into the catalog table."""
    products, changes = load_raw_tables(spark, data_dir, "products", "product_changes")
    new_changes = changes.where(f"changed_at >= {timestamp_literal(since)}")
    return warehouse.merge_catalog(
        products, new_changes, resolve_output_dir(spark, out_dir)
    )


def catalog_replica_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update a service's catalog replica from the product change stream."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/catalog_replica"
    changes = stream_raw(spark, data_dir, "product_changes")
    run_to_end(
        consumers.start_replica(changes, output_path, buckets=buckets, interval=None)
    )
    return consumers.read_replica(spark, output_path)


def catalog_snapshot(
    spark: SparkSession, data_dir: str, *, before: datetime = CATALOG_EXPORT_TIME
) -> DataFrame:
    """Build a point-in-time catalog snapshot from the product changes made before the given timestamp."""
    changes = read_raw(spark, data_dir, "product_changes")
    return catalog.catalog_replica(
        changes.where(f"changed_at < {timestamp_literal(before)}")
    )


def resync_catalog(
    spark: SparkSession, data_dir: str, *, exported_at: datetime = CATALOG_EXPORT_TIME
) -> DataFrame:
    """Return active products that were missing or stale in the replica at export time and need republishing."""
    replica = catalog_snapshot(spark, data_dir, before=exported_at)
    return catalog.find_stale_products(read_raw(spark, data_dir, "products"), replica)


def search_products(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str | None = "kettle|lantern",
    category: str | None = "Cookware",
    min_price: Decimal | None = Decimal("5.00"),
    max_price: Decimal | None = Decimal("80.00"),
    page: int = 1,
    page_size: int = 10,
) -> DataFrame:
    """Return one page of active products matching a pattern, category and price range."""
    return catalog.search_products(
        read_raw(spark, data_dir, "products"),
        pattern=pattern,
        category=category,
        min_price=min_price,
        max_price=max_price,
        page=page,
        page_size=page_size,
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history as SCD Type 2 validity intervals."""
    return catalog.price_history(_load_price_events(spark, data_dir))


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose unit price does not match the catalog price at order time."""
    return catalog.audit_order_prices(
        read_raw(spark, data_dir, "placed_orders"), _load_price_events(spark, data_dir)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from daily sales and catalog prices."""
    prices = load_silver_table(spark, data_dir, silver.PRODUCTS)
    return catalog.price_elasticity(read_raw(spark, data_dir, "placed_orders"), prices)


def _load_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_silver_table(spark, data_dir, silver.PRODUCTS).select(
            "product_id", "event_timestamp", "price"
        )
    )
