"""Jobs that update the product catalog and inventory tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.operators import adjustments, catalog, reservations, stock
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DEFAULT_BUCKETS, Table, partition_by_bucket


def merge_catalog(
    products: DataFrame,
    changes: DataFrame,
    output_dir: str,
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge a batch of changes into the ``catalog`` table, seeded from ``products``, and return the updated table.

    Buckets are swapped in only after all of them are written, so a failed write leaves the previous catalog intact.
    """
    table = Table(
        products.sparkSession,
        output_dir,
        "catalog",
        partition_by_bucket("product_id", buckets=num_buckets),
    )
    merged_df = catalog.merge_catalog(
        table.read() if table.exists else products, changes
    )
    return table.replace_partitions(merged_df, even_if_empty=table.partitions()).read()


def init_inventory(
    product_changes: DataFrame, inventory: DataFrame, output_dir: str
) -> DataFrame:
    """Insert missing products into the inventory table, seeded from ``inventory``, and return the updated table."""
    table = Table(inventory.sparkSession, output_dir, "inventory")
    existing_df = (
        table.read() if table.exists else inventory.selectExpr("*", "false AS inserted")
    )
    inserts_df = stock.new_inventory_items(product_changes, existing_df).selectExpr(
        "*", "true AS inserted"
    )
    return table.append(
        inserts_df if table.exists else union_by_name([existing_df, inserts_df])
    ).read()


def reserve_stock(
    placed_orders: DataFrame, inventory: DataFrame, output_dir: str
) -> DataFrame:
    """Write each order's reservation decision and the holds for reserved orders, and return the decisions."""
    spark = placed_orders.sparkSession
    outcomes = reservations.check_reservations(placed_orders, inventory)
    decisions = Table(spark, output_dir, "decisions").replace(outcomes).read()
    Table(spark, output_dir, "holds").replace(
        reservations.build_reservation_rows(placed_orders, decisions)
    )
    return decisions


def fulfil_reservations(
    movements: DataFrame, order_events: DataFrame, inventory: DataFrame, output_dir: str
) -> DataFrame:
    """Write the fulfilled holds of paid orders and the updated inventory, and return that inventory.

    ``inventory`` is the opening stock, before any movements. Both tables are recomputed from it and the log on every
    run, so a hold is never fulfilled twice, and holds that have since been closed in the log are excluded.
    """
    spark = movements.sparkSession
    matched_holds = reservations.paid_holds(movements, order_events).join(
        inventory.select("product_id"), "product_id"
    )
    holds = (
        Table(spark, output_dir, "holds")
        .replace(matched_holds.selectExpr("*", "'Fulfilled' AS status"))
        .read()
    )
    updated_inventory = reservations.fulfil_holds(
        stock.closing_stock(movements, inventory), holds
    )
    return Table(spark, output_dir, "inventory").replace(updated_inventory).read()


def restore_cancelled_stock(
    placed_orders: DataFrame,
    order_events: DataFrame,
    movements: DataFrame,
    products: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Restock the catalog table from the holds of cancelled orders, and return the stock restored by this run.

    The catalog is recomputed as ``products`` plus every hold in a ledger table. New holds are appended to the ledger
    last, so the next run safely redoes one that was interrupted before that point.
    """
    spark = placed_orders.sparkSession
    ledger = Table(spark, output_dir, "restored_holds")
    pending_holds = reservations.cancelled_holds(movements, placed_orders, order_events)
    if ledger.exists:
        restored_holds = ledger.read()
        pending_holds = pending_holds.join(
            restored_holds, reservations.HOLD_KEYS, "left_anti"
        )
        products = reservations.restock_catalog(products, restored_holds)
    pending_holds = materialize(pending_holds)
    Table(spark, output_dir, "catalog").replace(
        reservations.restock_catalog(products, pending_holds)
    )
    ledger.append(pending_holds)
    return reservations.compute_stock_restorations(products, pending_holds)


def release_stale_holds(
    movements: DataFrame,
    order_events: DataFrame,
    inventory: DataFrame,
    now: datetime,
    output_dir: str,
) -> DataFrame:
    """Write the released holds of unpaid orders and the updated inventory, and return each stale hold's outcome.

    ``inventory`` is the opening stock, before any movements. All outputs are recomputed from it and the logs on every
    run, so a hold is never released twice.
    """
    spark = movements.sparkSession
    current_stock = materialize(stock.closing_stock(movements, inventory))
    outcomes = reservations.decide_releases(
        reservations.stale_holds(movements, order_events, now), current_stock
    )
    decisions = Table(spark, output_dir, "decisions").replace(outcomes).read()
    released_holds = reservations.released_holds(decisions)
    Table(spark, output_dir, "holds").replace(released_holds)
    Table(spark, output_dir, "inventory").replace(
        reservations.release_holds(current_stock, released_holds)
    )
    return decisions


def apply_adjustments(
    movements: DataFrame, inventory: DataFrame, output_dir: str
) -> DataFrame:
    """Write the outcome of each adjustment and the updated inventory, and return the outcomes."""
    spark = movements.sparkSession
    decisions = (
        Table(spark, output_dir, "decisions")
        .replace(adjustments.decide_adjustments(movements, inventory))
        .read()
    )
    Table(spark, output_dir, "inventory").replace(
        adjustments.adjusted_inventory(inventory, decisions)
    )
    return decisions
