"""Manual stock adjustments, applied in chronological order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.columns import first_matching_label, named
from tillhouse.operators.balances import BALANCE_AFTER, IS_REJECTED, with_balances
from tillhouse.operators.keyed import join_by_key
from tillhouse.operators.stock import AVAILABLE_QUANTITY
from tillhouse.operators.validation import ADJUSTMENT_RULES, passes_all_rules

_MOVEMENT_ORDER = ("moved_at", "movement_id")


def decide_adjustments(movements: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each adjustment's ``outcome`` and the resulting stock on hand. Reserved units cannot be removed."""
    adjustments = (
        movements.where("kind = 'Adjust'")
        .select(
            "product_id",
            *_MOVEMENT_ORDER,
            "quantity",
            *named(is_valid=passes_all_rules(ADJUSTMENT_RULES)),
        )
        .distinct()
    )
    stock = inventory.select(
        "product_id", "quantity_reserved", *named(opening=AVAILABLE_QUANTITY)
    )
    entries = join_by_key(adjustments, stock, ["product_id"]).withColumns(
        {
            "change": expr(
                "if(is_valid AND opening IS NOT NULL, bigint(quantity), 0L)"
            ),
            "opening": expr("coalesce(opening, 0L)"),
        }
    )
    return with_balances(entries, _MOVEMENT_ORDER).select(
        "movement_id",
        "product_id",
        "moved_at",
        "quantity",
        *named(
            outcome=first_matching_label(
                {
                    "invalid": "NOT is_valid",
                    "not_found": "quantity_reserved IS NULL",
                    "restocked": "quantity > 0",
                    "insufficient": IS_REJECTED,
                },
                "removed",
            ),
            on_hand_after=f"quantity_reserved + {BALANCE_AFTER}",
        ),
    )


def adjusted_inventory(inventory: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the inventory updated with the accepted adjustments."""
    applied = (
        decisions.where("outcome IN ('restocked', 'removed')")
        .groupBy("product_id")
        .agg(
            *named(
                net="sum(quantity)",
                adjusted_at="max(moved_at)",
                restocked_at="max(moved_at) FILTER (WHERE quantity > 0)",
            )
        )
    )
    return (
        inventory.join(applied, "product_id", "left")
        .withColumns(
            {
                "quantity_on_hand": expr("quantity_on_hand + coalesce(net, 0)"),
                "last_restocked_at": expr("coalesce(restocked_at, last_restocked_at)"),
                "updated_at": expr("coalesce(adjusted_at, updated_at)"),
            }
        )
        .select(*inventory.columns)
    )
