"""Warehouse inventory records, stock levels, balances and turnover."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, lower

from tillhouse.functions.columns import first_matching_label, named
from tillhouse.functions.money import divide_or_null
from tillhouse.functions.times import utc_period_start
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.keyed import first_per_key, join_by_key
from tillhouse.operators.timelines import Timelines
from tillhouse.sources.scratch import materialize

# Defaults for new inventory records, and the available quantity at or below which the badge shows "Low Stock".
DEFAULT_REORDER_LEVEL = 10
DEFAULT_REORDER_QUANTITY = 50
LOW_STOCK_BADGE_THRESHOLD = 10

STOCK_LEVELS = ("low", "out", "normal")

# Unreserved units of an inventory row, which can be reserved or removed.
AVAILABLE_QUANTITY = "bigint(quantity_on_hand) - quantity_reserved"

# Signed deltas that a movement applies to the on-hand and reserved balances.
_ON_HAND_CHANGE = (
    "quantity * CASE kind WHEN 'Adjust' THEN 1L WHEN 'Fulfil' THEN -1 ELSE 0 END"
)
_RESERVED_CHANGE = "quantity * CASE WHEN kind = 'Reserve' THEN 1L WHEN kind IN ('Release', 'Fulfil') THEN -1 ELSE 0 END"


def new_inventory_items(product_changes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build a record for each product missing from the inventory, using its earliest ``Created`` change."""
    created = first_per_key(
        product_changes.where("change_type = 'Created'"),
        ["product_id"],
        "changed_at, change_id",
    )
    return created.join(inventory, "product_id", "left_anti").select(
        "product_id",
        *named(
            product_name="coalesce(name, '')",
            quantity_on_hand="coalesce(stock_quantity, 0)",
            quantity_reserved="0",
            reorder_level=str(DEFAULT_REORDER_LEVEL),
            reorder_quantity=str(DEFAULT_REORDER_QUANTITY),
            last_restocked_at="timestamp(NULL)",
            created_at="changed_at",
            updated_at="changed_at",
        ),
    )


def stock_status(
    inventory: DataFrame, *, level: str | None = None, name: str | None = None
) -> DataFrame:
    """Return each item's available stock, reorder flag, badge and stock level flags.

    Optionally filter by ``level`` or by a case-insensitive ``name`` substring. Items that are on hand but fully
    reserved match none of the levels.
    """
    if level is not None and level not in STOCK_LEVELS:
        raise ValueError(
            f"level must be one of {', '.join(STOCK_LEVELS)}, not {level!r}"
        )
    if name and name.strip():
        inventory = inventory.where(lower("product_name").contains(lower(lit(name))))
    is_out_of_stock = "quantity_on_hand = 0"
    is_low = f"available <= {LOW_STOCK_BADGE_THRESHOLD}"
    items = inventory.select("*", *named(available=AVAILABLE_QUANTITY))
    status = items.select(
        "product_id",
        "product_name",
        "available",
        *named(
            is_low_stock="available <= reorder_level",
            badge=first_matching_label(
                {"Out of Stock": is_out_of_stock, "Low Stock": is_low}, "In Stock"
            ),
            in_low=f"available > 0 AND {is_low}",
            in_out=is_out_of_stock,
            in_normal=f"NOT {is_low}",
        ),
    )
    return status.where(f"in_{level}") if level else status


def stock_ledger(movements: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute running on-hand and reserved balances after each recorded movement, flagging invalid balances.

    Opening balances are unioned in with a null timestamp so that they sort first per product, which avoids a join.
    """
    columns = ("movement_id", "product_id", "kind", "moved_at", "quantity")
    opening_balances = inventory.select(
        "product_id", "quantity_on_hand", "quantity_reserved"
    )
    entries = union_by_name([movements.select(*columns), opening_balances])
    ledger = Timelines.of(
        entries, ["product_id"], ["moved_at", "movement_id"], drop_repeats=True
    ).running_sums(
        on_hand=f"coalesce(quantity_on_hand, {_ON_HAND_CHANGE})",
        reserved=f"coalesce(quantity_reserved, {_RESERVED_CHANGE})",
    )
    return ledger.rows.where("movement_id IS NOT NULL").selectExpr(
        *columns,
        "on_hand",
        "reserved",
        "reserved < 0 OR reserved > on_hand AS is_broken",
    )


def closing_stock(movements: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the inventory with the ledger's closing balances, computed by aggregation so no sort is needed."""
    net_deltas = (
        _with_stock_deltas(movements)
        .groupBy("product_id")
        .agg(*named(on_hand="sum(on_hand)", reserved="sum(reserved)"))
    )
    return (
        inventory.join(net_deltas, "product_id", "left")
        .withColumns(
            {
                "quantity_on_hand": expr("quantity_on_hand + coalesce(on_hand, 0)"),
                "quantity_reserved": expr("quantity_reserved + coalesce(reserved, 0)"),
            }
        )
        .drop("on_hand", "reserved")
    )


def available_stock_deltas(movements: DataFrame) -> DataFrame:
    """Return the movements that affect available stock, with the delta as ``change``. Duplicates are not removed."""
    delta = named(change=f"{_ON_HAND_CHANGE} - {_RESERVED_CHANGE}")
    return movements.select("movement_id", "product_id", "moved_at", *delta).where(
        "change != 0"
    )


def find_reorder_level_crossings(
    deltas: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Find the movements where available stock falls to or below ``reorder_level``, or rises back above it.

    Each product's running balance starts from its ``opening`` stock.
    """
    entries = join_by_key(deltas, opening_balances, ["product_id"], "inner")
    timelines = Timelines.of(
        entries, ["product_id"], ["moved_at", "movement_id"], drop_repeats=True
    )
    balances = timelines.running_sums(net="change").rows.selectExpr(
        "*", "opening + net AS available"
    )
    crossings = balances.where(
        "(available <= reorder_level) != (available - change <= reorder_level)"
    )
    return materialize(
        crossings.select(
            "movement_id", "product_id", "moved_at", "available", "reorder_level"
        )
    )


def build_low_stock_alerts(crossings: DataFrame) -> DataFrame:
    """Build one alert per downward crossing. Crossings alternate direction, so the next one, if any, clears it."""
    intervals = Timelines.of(
        crossings, ["product_id"], ["moved_at", "movement_id"]
    ).following(cleared_at="moved_at")
    return intervals.rows.where("available <= reorder_level").withColumnRenamed(
        "moved_at", "alerted_at"
    )


def reorder_suggestions(inventory: DataFrame) -> DataFrame:
    """Return items at or below their reorder level, with the units needed to exceed it, rounded up to whole lots."""
    lot_size = "greatest(reorder_quantity, 1)"
    return (
        inventory.select("*", *named(available=AVAILABLE_QUANTITY))
        .where("available <= reorder_level")
        .selectExpr(
            "product_id",
            "product_name",
            "available",
            "reorder_level",
            f"((reorder_level - available) DIV {lot_size} + 1) * {lot_size} AS suggested_units",
        )
    )


def inventory_turnover(movements: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute monthly turnover per product as units fulfilled divided by the mean of opening and closing stock.

    Months without movements are omitted.
    """
    monthly = (
        _with_stock_deltas(movements)
        .groupBy(
            "product_id", *named(month_start=utc_period_start("moved_at", "month"))
        )
        .agg(
            *named(
                units_fulfilled="sum(if(kind = 'Fulfil', quantity, 0))",
                net="sum(on_hand)",
            )
        )
    )
    balances = monthly.join(
        inventory.select("product_id", "quantity_on_hand"), "product_id", "left"
    ).selectExpr(
        "*",
        "coalesce(quantity_on_hand, 0) + sum(net) OVER (PARTITION BY product_id ORDER BY month_start) AS closing",
    )
    mean_stock = "(2 * closing - net) / 2"
    return balances.select(
        "product_id",
        "month_start",
        "units_fulfilled",
        *named(
            opening_on_hand="closing - net",
            closing_on_hand="closing",
            turnover=f"if({mean_stock} > 0, {divide_or_null('units_fulfilled', mean_stock)}, NULL)",
        ),
    )


def _with_stock_deltas(movements: DataFrame) -> DataFrame:
    deduplicated = movements.select(
        "movement_id", "product_id", "kind", "moved_at", "quantity"
    ).distinct()
    return deduplicated.select(
        "*", *named(on_hand=_ON_HAND_CHANGE, reserved=_RESERVED_CHANGE)
    )
