"""Reserve stock for orders and close the resulting holds through fulfilment or saga compensation.

``check_reservations`` and ``catalog_stock_outcomes`` evaluate each order independently against one stock snapshot,
so accepted orders may jointly oversell; ``allocation`` resolves contention between orders. Their window partitions
are bounded by one order's lines, which are exploded from a single row.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.columns import is_not_true, first_matching_label, named
from tillhouse.functions.money import divide_or_null
from tillhouse.functions.times import (
    timestamp_literal,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from tillhouse.operators.balances import BALANCE_AFTER, IS_REJECTED, with_balances
from tillhouse.operators.keyed import join_by_key
from tillhouse.operators.orders import (
    explode_order_lines,
    order_states,
    deduplicate_orders,
)
from tillhouse.operators.payments import payment_states
from tillhouse.operators.stock import AVAILABLE_QUANTITY
from tillhouse.operators.validation import RESERVATION_LINE_RULES, passes_all_rules

HOLD_TTL = timedelta(minutes=30)
HOLD_KEYS = ["order_id", "product_id"]


def check_reservations(
    placed_orders: DataFrame, inventory: DataFrame, hold_time: timedelta = HOLD_TTL
) -> DataFrame:
    """Check whether each order can be fully reserved from inventory, reporting the first failing line if not."""
    stock = inventory.select("product_id", *named(available=AVAILABLE_QUANTITY))
    lines = _with_cumulative_units(
        explode_order_lines(placed_orders, "created_at", keep_empty=True)
    )
    checked_lines = lines.join(stock, "product_id", "left").select(
        "*",
        *named(
            fault=first_matching_label(
                {
                    "not_found": "available IS NULL",
                    "insufficient": "units_so_far > available",
                }
            )
        ),
    )
    is_valid = f"every({passes_all_rules(RESERVATION_LINE_RULES)})"
    orders = checked_lines.groupBy("order_id", "created_at").agg(
        *named(
            is_valid=is_valid,
            failed=f"if({is_valid}, min(struct(line_number, product_id, fault)) FILTER (WHERE fault IS NOT NULL), NULL)",
        )
    )
    return orders.select(
        "order_id",
        *named(
            outcome="if(is_valid, coalesce(failed.fault, 'reserved'), 'invalid')",
            failed_line="failed.line_number",
            failed_product_id="failed.product_id",
            expires_at=f"if(is_valid AND failed IS NULL, {shift_timestamp('created_at', hold_time)}, NULL)",
        ),
    )


def build_reservation_rows(placed_orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build one reservation row per line of each order that ``check_reservations`` marked as reserved."""
    reserved_orders = decisions.where("outcome = 'reserved'").select(
        "order_id", "expires_at"
    )
    return (
        explode_order_lines(placed_orders, "created_at")
        .join(reserved_orders, "order_id")
        .selectExpr(
            "order_id",
            "line_number",
            "product_id",
            "quantity",
            "'Reserved' AS status",
            "created_at",
            "expires_at",
        )
    )


def catalog_stock_outcomes(placed_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the outcome of reserving each order line against catalog stock.

    An order's first failure rolls back its earlier lines and skips the later ones.
    """
    stock = products.select("product_id", "is_active", "stock_quantity")
    lines = _with_cumulative_units(explode_order_lines(placed_orders)).join(
        stock, "product_id", "left"
    )
    line_columns = ("order_id", "line_number", "product_id", "quantity")
    checked_lines = lines.select(
        *line_columns,
        *named(
            fault=first_matching_label(
                {
                    "not_found": "is_active IS NULL",
                    "inactive": "NOT is_active",
                    "bad_quantity": is_not_true("quantity > 0"),
                    "insufficient": "units_so_far > stock_quantity",
                }
            )
        ),
    )
    first_failed_line = "min(if(fault IS NULL, NULL, line_number)) OVER (PARTITION BY order_id) AS first_fault"
    return checked_lines.selectExpr("*", first_failed_line).select(
        *line_columns,
        *named(
            outcome=first_matching_label(
                {
                    "rolled_back": "line_number < first_fault",
                    "failed": "line_number = first_fault",
                    "skipped": "line_number > first_fault",
                },
                "reserved",
            ),
            failure_reason="if(line_number = first_fault, fault, NULL)",
        ),
    )


def open_holds(movements: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Return the ``units`` reserved but not released or fulfilled per order and product, plus ``extra_aggregates``."""
    holds = (
        _select_hold_movements(movements)
        .distinct()
        .groupBy(*HOLD_KEYS)
        .agg(
            *named(
                units="sum(quantity * if(kind = 'Reserve', 1L, -1L))",
                **extra_aggregates,
            )
        )
    )
    return holds.where("units > 0")


def paid_holds(movements: DataFrame, order_events: DataFrame) -> DataFrame:
    """Return the open holds of orders with a processed payment, including expired holds."""
    paid_orders = (
        order_events.where("event_type = 'PaymentProcessed'")
        .select("order_id")
        .distinct()
    )
    return join_by_key(open_holds(movements), paid_orders, ["order_id"], "inner")


def cancelled_holds(
    movements: DataFrame, placed_orders: DataFrame, order_events: DataFrame
) -> DataFrame:
    """Return the open holds of cancelled orders, excluding units that were already released."""
    cancelled_orders = (
        order_states(placed_orders, order_events)
        .where("status = 'Cancelled'")
        .select("order_id")
    )
    return join_by_key(open_holds(movements), cancelled_orders, ["order_id"], "inner")


def stale_holds(
    movements: DataFrame,
    order_events: DataFrame,
    now: datetime,
    hold_time: timedelta = HOLD_TTL,
) -> DataFrame:
    """Return the open holds of unpaid orders where the payment failed or the hold expired, with the ``reason``."""
    holds = open_holds(
        movements,
        expires_at=shift_timestamp(
            "min(moved_at) FILTER (WHERE kind = 'Reserve')", hold_time
        ),
    )
    payment_results = order_events.where(
        "event_type IN ('PaymentProcessed', 'PaymentFailed')"
    )
    payments = payment_results.groupBy("order_id").agg(
        *named(is_paid="any(event_type = 'PaymentProcessed')")
    )
    unpaid = join_by_key(
        holds.where("expires_at IS NOT NULL"), payments, ["order_id"]
    ).where(is_not_true("is_paid"))
    reason = first_matching_label(
        {
            "payment_failed": "NOT is_paid",
            "expired": f"expires_at < {timestamp_literal(now)}",
        }
    )
    candidates = unpaid.select(
        *HOLD_KEYS, *named(quantity="units", expires_at="expires_at", reason=reason)
    )
    return candidates.where("reason IS NOT NULL")


def decide_releases(holds: DataFrame, inventory: DataFrame) -> DataFrame:
    """Evaluate each product's stale holds in expiry order, refusing releases above the remaining reserved quantity."""
    joined = join_by_key(
        holds, inventory.select("product_id", "quantity_reserved"), ["product_id"]
    )
    entries = joined.select(
        "*",
        *named(opening="coalesce(bigint(quantity_reserved), 0L)", change="-quantity"),
    )
    return with_balances(entries, ["expires_at", "order_id"]).select(
        *holds.columns,
        *named(
            outcome=first_matching_label(
                {"not_found": "quantity_reserved IS NULL", "refused": IS_REJECTED},
                "released",
            ),
            reserved_after=f"if(quantity_reserved IS NULL, NULL, {BALANCE_AFTER})",
        ),
    )


def released_holds(decisions: DataFrame) -> DataFrame:
    """Return the holds that ``decide_releases`` marked as released, with their new status."""
    return decisions.where("outcome = 'released'").select(
        *HOLD_KEYS,
        *named(
            units="quantity",
            expires_at="expires_at",
            status="if(reason = 'expired', 'Expired', 'Canceled')",
        ),
    )


def release_holds(inventory: DataFrame, holds: DataFrame) -> DataFrame:
    """Subtract the held units from each product's reserved quantity."""
    joined = inventory.join(_aggregate_holds_by_product(holds), "product_id", "left")
    updated = joined.withColumn(
        "quantity_reserved", expr("quantity_reserved - coalesce(units, 0)")
    )
    return updated.drop("holds", "units")


def fulfil_holds(inventory: DataFrame, holds: DataFrame) -> DataFrame:
    """Subtract held units from on-hand and reserved stock, adding ``holds_fulfilled`` and ``units_fulfilled``."""
    return (
        inventory.join(_aggregate_holds_by_product(holds), "product_id", "left")
        .withColumns(
            {
                "holds_fulfilled": expr("coalesce(holds, 0)"),
                "units_fulfilled": expr("coalesce(units, 0)"),
                "quantity_on_hand": expr("quantity_on_hand - coalesce(units, 0)"),
                "quantity_reserved": expr("quantity_reserved - coalesce(units, 0)"),
            }
        )
        .drop("holds", "units")
    )


def compute_stock_restorations(products: DataFrame, holds: DataFrame) -> DataFrame:
    """Compute each held product's stock before and after restoration, including products missing from the catalog."""
    stock = products.selectExpr(
        "product_id", "bigint(stock_quantity) AS stock_before", "true AS is_listed"
    )
    return (
        _aggregate_holds_by_product(holds)
        .join(stock, "product_id", "left")
        .selectExpr(
            "product_id",
            "holds AS cancelled_orders",
            "units AS restored_units",
            "is_listed IS TRUE AS product_known",
            "stock_before",
            "stock_before + units AS stock_after",
        )
    )


def restock_catalog(products: DataFrame, holds: DataFrame) -> DataFrame:
    """Add the held units back to each product's catalog stock."""
    joined = products.join(_aggregate_holds_by_product(holds), "product_id", "left")
    return joined.withColumn(
        "stock_quantity", expr("stock_quantity + coalesce(units, 0)")
    ).drop("holds", "units")


def reservation_health(
    movements: DataFrame, now: datetime, hold_time: timedelta = HOLD_TTL
) -> DataFrame:
    """Aggregate reservation outcomes, mean hold duration and expired open holds by UTC start date."""

    def first_moved_at(kind: str) -> str:
        return f"min(moved_at) FILTER (WHERE kind = '{kind}')"

    holds = (
        _select_hold_movements(movements)
        .groupBy(*HOLD_KEYS)
        .agg(
            *named(
                started_at=first_moved_at("Reserve"),
                is_fulfilled="any(kind = 'Fulfil')",
                ended_at=f"coalesce({first_moved_at('Fulfil')}, {first_moved_at('Release')})",
            )
        )
    )
    return (
        holds.where("started_at IS NOT NULL")
        .groupBy(*named(start_date=utc_date("started_at")))
        .agg(
            *named(
                reservations="count(*)",
                fulfilled="count_if(is_fulfilled)",
                released="count_if(ended_at IS NOT NULL AND NOT is_fulfilled)",
                still_open="count_if(ended_at IS NULL)",
                expired=f"count_if(ended_at IS NULL AND started_at < {timestamp_literal(now - hold_time)})",
                success_rate=divide_or_null("count_if(is_fulfilled)", "count(*)"),
                mean_held_seconds=f"avg({seconds_between('started_at', 'ended_at')})",
            )
        )
    )


def saga_metrics(
    placed_orders: DataFrame, order_events: DataFrame, movements: DataFrame
) -> DataFrame:
    """Compute the rates of failed, partially reserved and fully restored orders, and the mean compensation latency."""
    failures = (
        order_events.where("event_type = 'ReservationFailed'")
        .groupBy("order_id")
        .agg(*named(failed_at="min(occurred_at)"))
    )
    hold_totals = (
        _select_hold_movements(movements)
        .where("kind != 'Fulfil'")
        .distinct()
        .groupBy(*HOLD_KEYS)
        .agg(
            *named(
                reserved="sum(quantity) FILTER (WHERE kind = 'Reserve')",
                released="sum(if(kind = 'Release', quantity, 0))",
                released_at="max(moved_at) FILTER (WHERE kind = 'Release')",
            )
        )
    )
    compensations = hold_totals.groupBy("order_id").agg(
        *named(
            is_partial="count(reserved) > 0",
            is_restored="every(released >= reserved) AND count(released_at) > 0",
            released_at="max(released_at)",
        )
    )
    orders = deduplicate_orders(placed_orders).join(
        failures.join(compensations, "order_id", "left"), "order_id", "left"
    )
    failed_count = "count(failed_at)"
    partial_count = "count_if(is_partial)"
    restored_count = "count_if(is_restored)"
    latency = f"greatest({seconds_between('failed_at', 'released_at')}, 0)"
    return orders.agg(
        *named(
            total_orders="count(*)",
            failed_orders=failed_count,
            partial_orders=partial_count,
            restored_orders=restored_count,
            compensation_rate=divide_or_null(failed_count, "count(*)"),
            partial_success_rate=divide_or_null(partial_count, failed_count),
            restoration_rate=divide_or_null(restored_count, partial_count),
            mean_latency_seconds=f"avg({latency}) FILTER (WHERE is_restored)",
        )
    )


def find_saga_inconsistencies(
    placed_orders: DataFrame,
    order_events: DataFrame,
    payment_events: DataFrame,
    movements: DataFrame,
) -> DataFrame:
    """Return one row per inconsistency between an order's status, payments and held stock."""
    payment_counts = (
        payment_states(payment_events)
        .groupBy("order_id")
        .agg(
            *named(
                completed_payments="count_if(status = 'Completed')",
                refunded_payments="count_if(status = 'Refunded')",
            )
        )
    )
    held_units = (
        open_holds(movements).groupBy("order_id").agg(*named(held_units="sum(units)"))
    )
    metric_columns = ["completed_payments", "refunded_payments", "held_units"]
    orders = (
        order_states(placed_orders, order_events)
        .join(payment_counts, "order_id", "left")
        .join(held_units, "order_id", "left")
    )
    has_shipped = "status IN ('Shipped', 'Delivered')"
    is_cancelled_or_refunded = "status IN ('Cancelled', 'Refunded')"
    checks = {
        "charged_twice": "completed_payments > 1",
        "paid_but_pending": "status = 'Pending' AND completed_payments > 0",
        "refund_due": f"{is_cancelled_or_refunded} AND completed_payments > 0",
        "shipped_unpaid": f"{has_shipped} AND completed_payments + refunded_payments = 0",
        "stock_still_held": f"({has_shipped} OR {is_cancelled_or_refunded}) AND held_units > 0",
    }
    finding_exprs = ", ".join(
        first_matching_label({finding: condition})
        for finding, condition in checks.items()
    )
    findings = orders.fillna(0, metric_columns).selectExpr(
        "order_id",
        f"explode(array({finding_exprs})) AS finding",
        "status",
        *metric_columns,
    )
    return findings.where("finding IS NOT NULL")


def _with_cumulative_units(lines: DataFrame) -> DataFrame:
    """Add ``units_so_far``, the running total of quantity per order and product in line order."""
    cumulative_units = (
        "sum(quantity) OVER (PARTITION BY order_id, product_id ORDER BY line_number)"
    )
    return lines.select("*", *named(units_so_far=cumulative_units))


def _select_hold_movements(movements: DataFrame) -> DataFrame:
    hold_movements = movements.where(
        "order_id IS NOT NULL AND kind IN ('Reserve', 'Release', 'Fulfil')"
    )
    return hold_movements.select(
        "movement_id", *HOLD_KEYS, "kind", "moved_at", "quantity"
    )


def _aggregate_holds_by_product(holds: DataFrame) -> DataFrame:
    return holds.groupBy("product_id").agg(*named(holds="count(*)", units="sum(units)"))
