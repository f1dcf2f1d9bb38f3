"""First come, first served allocation of limited stock to orders, without partial fulfilment.

Each decision affects the stock left for later orders, across products, but most orders can be decided independently:

* An order is accepted if there is enough stock even when every earlier undecided order is accepted.
* An order is rejected if it needs more of a product than remains after the accepted orders.

Both rules run over the whole backlog in parallel and produce a smaller backlog with the same schema. Between
parallel passes, a single task processes a bounded batch of the oldest contested orders sequentially, so a long
dependency chain between orders cannot stall progress.
"""

import pandas as pd
from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.keyed import join_by_key
from tillhouse.operators.orders import explode_order_lines, deduplicate_orders
from tillhouse.operators.stock import AVAILABLE_QUANTITY
from tillhouse.operators.timelines import Timelines
from tillhouse.sources.scratch import materialize

LINES_PER_TASK = 300_000

_PRIORITY_ORDER = ("created_at", "order_id")
_ORDER_WINDOW = "OVER (PARTITION BY order_id)"


def allocate_stock(
    placed_orders: DataFrame, inventory: DataFrame, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Return each order's ``accepted`` flag and ``allocated_units``. Rejected orders are allocated no stock."""
    backlog = _filter_feasible_orders(demand_and_supply(placed_orders, inventory))
    pass_results = []
    while True:
        pass_results.append(materialize(_accept_uncontested(backlog)))
        backlog = _update_backlog(pass_results[-1])
        if backlog.count() <= lines_per_task:
            pass_results.append(_allocate_sequentially(backlog))
            break
        pass_results.append(
            materialize(_allocate_oldest_batch(backlog, lines_per_task))
        )
        backlog = _update_backlog(pass_results[-1])
    allocations = (
        union_by_name(pass_results)
        .where("accepted")
        .groupBy("order_id")
        .agg(*named(units="sum(units)"))
    )
    return (
        deduplicate_orders(placed_orders)
        .join(allocations, "order_id", "left")
        .selectExpr(
            "order_id",
            "units IS NOT NULL AS accepted",
            "coalesce(units, 0) AS allocated_units",
        )
    )


def demand_and_supply(placed_orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the requested ``units`` per order and product (null if any quantity is invalid) and the product's ``supply``."""
    demand = (
        explode_order_lines(placed_orders, "created_at")
        .groupBy(*_PRIORITY_ORDER, "product_id")
        .agg(*named(units="if(every((quantity > 0) IS TRUE), sum(quantity), NULL)"))
    )
    return demand.join(
        inventory.select("product_id", *named(supply=AVAILABLE_QUANTITY)),
        "product_id",
        "left",
    )


def _filter_feasible_orders(lines: DataFrame) -> DataFrame:
    """Keep the lines of orders that the remaining supply could fulfil completely."""
    flagged = lines.selectExpr(
        "*", f"every((units <= supply) IS TRUE) {_ORDER_WINDOW} AS is_possible"
    )
    return materialize(flagged.where("is_possible").drop("is_possible"))


def _accept_uncontested(backlog: DataFrame) -> DataFrame:
    """Add ``accepted``: true if the order can be fulfilled regardless of earlier decisions, otherwise null."""
    cumulative_demand = (
        Timelines.of(backlog, ["product_id"], _PRIORITY_ORDER)
        .running_sums(wanted="units")
        .rows
    )
    return cumulative_demand.selectExpr(
        *backlog.columns,
        f"if(every(wanted <= supply) {_ORDER_WINDOW}, true, NULL) AS accepted",
    )


def _update_backlog(decisions: DataFrame) -> DataFrame:
    """Return the undecided lines that are still feasible after deducting accepted orders from the supply.

    It is safe to deduct later accepted orders too, because they left enough stock for every earlier order.
    """
    allocated = (
        decisions.where("accepted")
        .groupBy("product_id")
        .agg(*named(taken="sum(units)"))
    )
    undecided = join_by_key(
        decisions.where("accepted IS NULL"), allocated, ["product_id"]
    )
    return _filter_feasible_orders(
        undecided.selectExpr(
            *_PRIORITY_ORDER,
            "product_id",
            "units",
            "supply - coalesce(taken, 0) AS supply",
        )
    )


def _allocate_oldest_batch(backlog: DataFrame, lines_per_task: int) -> DataFrame:
    """Set ``accepted`` on all lines of the orders that start within the first ``lines_per_task`` lines."""
    numbered = (
        Timelines.of(backlog, [], [*_PRIORITY_ORDER, "product_id"])
        .numbered("line")
        .rows
    )
    in_batch = named(is_due=f"min(line) {_ORDER_WINDOW} <= {lines_per_task}")
    flagged = materialize(numbered.select(*backlog.columns, *in_batch))
    return union_by_name(
        [
            _allocate_sequentially(flagged.where("is_due")),
            flagged.where("NOT is_due").drop("is_due"),
        ]
    )


def _allocate_sequentially(backlog: DataFrame) -> DataFrame:
    """Add ``accepted`` by processing orders one at a time. The backlog must be small enough for a single task."""

    def allocate_partition(batches):
        frames = list(batches)
        if not frames:
            return
        lines = pd.concat(frames, ignore_index=True)
        remaining_supply = dict(zip(lines["product_id"], lines["supply"]))
        baskets = {}
        for order_id, product_id, units in zip(
            lines["order_id"], lines["product_id"], lines["units"]
        ):
            baskets.setdefault(order_id, []).append((product_id, units))
        accepted_ids = set()
        for order_id, basket in baskets.items():
            if all(
                units <= remaining_supply[product_id] for product_id, units in basket
            ):
                accepted_ids.add(order_id)
                for product_id, units in basket:
                    remaining_supply[product_id] -= units
        yield lines.assign(accepted=lines["order_id"].isin(accepted_ids))

    sorted_lines = (
        backlog.coalesce(1)
        .sortWithinPartitions(*_PRIORITY_ORDER)
        .select("order_id", "product_id", "units", "supply")
    )
    return sorted_lines.mapInPandas(
        allocate_partition,
        "order_id string, product_id string, units long, supply long, accepted boolean",
    )
