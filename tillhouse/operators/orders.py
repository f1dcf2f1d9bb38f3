"""Order transformations: line items, pricing, status, edits and lookups.

Each input row holds an order and all its items, so collecting its lines again needs no more memory than that row did.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.columns import is_not_true, first_matching_label, named, is_in
from tillhouse.functions.money import cast_to_money_total, divide_or_null, total
from tillhouse.functions.text import is_blank
from tillhouse.functions.times import as_utc, timestamp_literal, utc_date
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.keyed import join_by_key, lookup_by_keys
from tillhouse.operators.ranking import paginate
from tillhouse.operators.timelines import Timelines

ORDER_STATUSES = (
    "Pending",
    "Confirmed",
    "Processing",
    "Shipped",
    "Delivered",
    "Cancelled",
    "Refunded",
)

# Matches order lines that count as a sale, even if the rest of the order is invalid.
IS_SALE = "product_id IS NOT NULL AND quantity > 0"


def deduplicate_orders(placed_orders: DataFrame, *columns: str) -> DataFrame:
    """Select ``order_id`` and the given columns, deduplicated by ``order_id``."""
    return placed_orders.select("order_id", *columns).dropDuplicates(["order_id"])


def drop_item_names(placed_orders: DataFrame) -> DataFrame:
    """Drop the client-supplied product names from ``items``. No rule uses them, and they increase shuffle size."""
    return placed_orders.withColumn(
        "items", expr("arrays_zip(items.product_id, items.unit_price, items.quantity)")
    )


def explode_order_lines(
    placed_orders: DataFrame, *columns: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per order item: 1-based ``line_number``, product, price, quantity and the order's ``columns``.

    With ``keep_empty``, an order without items produces one row with a null line number.
    """
    orders = deduplicate_orders(drop_item_names(placed_orders), *columns, "items")
    explode_func = "posexplode_outer" if keep_empty else "posexplode"
    lines = orders.selectExpr(
        "order_id", *columns, f"{explode_func}(items) AS (offset, item)"
    )
    return lines.selectExpr("order_id", *columns, "offset + 1 AS line_number", "item.*")


def compute_revenue_contributions(orders: DataFrame) -> DataFrame:
    """Return the ``orders`` and ``revenue`` each order contributes to the day, customer and product dimensions.

    Streaming aggregations do not support distinct counts, so these rows are built to give distinct order counts when
    summed: an order's lines are sorted by product, and only the first line of each product counts the order.
    """
    sales = orders.select(
        "customer_id",
        *named(
            day=f"string({utc_date('created_at')})",
            amount=cast_to_money_total("total_amount"),
            lines=f"""sort_array(transform(
            filter(items, item -> item.unit_price IS NOT NULL AND item.quantity > 0),
            item -> struct(item.product_id AS product_id, {cast_to_money_total('item.unit_price * item.quantity')} AS amount)))""",
        ),
    )

    def build_contribution(
        dimension: str, value: str, order_count: str, revenue: str
    ) -> str:
        return f"struct('{dimension}' AS dimension, {value} AS dimension_value, {order_count} AS orders, {revenue} AS revenue)"

    first_line_flag = "if(line.product_id <=> get(lines, place - 1).product_id, 0, 1)"
    per_product = f"transform(lines, (line, place) -> {build_contribution('product', 'line.product_id', first_line_flag, 'line.amount')})"
    per_order = f"array({build_contribution('day', 'day', '1', 'amount')}, {build_contribution('customer', 'customer_id', '1', 'amount')})"
    contributions = sales.selectExpr(
        f"inline(concat({per_order}, coalesce({per_product}, array())))"
    )
    return contributions.where("dimension_value IS NOT NULL")


def price_orders(placed_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order with its first validation ``error`` or, if valid, its ``items`` with catalog names and prices."""
    customer_columns = ("customer_id", "customer_email", "customer_name")
    catalog = products.select("product_id", "name", "price", "is_active")
    lines = (
        explode_order_lines(placed_orders)
        .join(catalog, "product_id", "left")
        .select(
            "*",
            *named(
                fault=first_matching_label(
                    {
                        "product_id": is_blank("product_id"),
                        "quantity": is_not_true("quantity > 0"),
                        "not_found": "is_active IS NULL",
                        "inactive": "NOT is_active",
                    }
                )
            ),
        )
    )
    item_struct = (
        "struct(product_id, name AS product_name, price AS unit_price, quantity)"
    )
    priced = lines.groupBy("order_id").agg(
        *named(
            first_fault="min(struct(line_number, fault)) FILTER (WHERE fault IS NOT NULL)",
            lines=f"sort_array(collect_list(struct(line_number, {item_struct} AS item)))",
            amount=total("price * quantity"),
        )
    )
    order_error = first_matching_label(
        {column: is_blank(column) for column in customer_columns}
        | {"no_items": "lines IS NULL"}
    )
    orders = deduplicate_orders(
        placed_orders, *customer_columns, "created_at", "notes"
    ).join(priced, "order_id", "left")
    validated = orders.select("*", *named(order_fault=order_error)).select(
        "*", *named(accepted="order_fault IS NULL AND first_fault IS NULL")
    )
    return validated.select(
        "order_id",
        *customer_columns,
        "created_at",
        "notes",
        "accepted",
        *named(
            error="coalesce(order_fault, first_fault.fault)",
            error_line="if(order_fault IS NULL, first_fault.line_number, NULL)",
            items="if(accepted, lines.item, NULL)",
            line_count="if(accepted, size(lines), NULL)",
            total_amount="if(accepted, amount, NULL)",
        ),
    )


def order_states(
    placed_orders: DataFrame, order_events: DataFrame, *columns: str
) -> DataFrame:
    """Return each order's ID and given columns, followed by its ``status``, ``updated_at`` and ``cancellation_reason``.

    A status change always applies. A payment confirms only a pending order, and a failed reservation cancels only
    a pending or confirmed one. Whether or not they apply, an order is never pending after either event, and never
    confirmed after a failed reservation. Each transition can therefore be validated against the previous relevant
    event, without replaying the full history.
    """
    target_status = f"""CASE
        WHEN event_type = 'PaymentProcessed' THEN 'Confirmed'
        WHEN event_type = 'ReservationFailed' THEN 'Cancelled'
        WHEN {is_in('new_status', ORDER_STATUSES)} THEN new_status END"""
    transitions = (
        order_events.where(
            "event_type IN ('PaymentProcessed', 'ReservationFailed', 'StatusChanged')"
        )
        .select(
            "order_id",
            "occurred_at",
            "event_id",
            "event_type",
            "reason",
            *named(target=target_status),
        )
        .where("target IS NOT NULL")
    )
    valid_transitions = (
        Timelines.of(
            transitions, ["order_id"], ["occurred_at", "event_id"], drop_repeats=True
        )
        .previous(
            last_target="target",
            last_but_payments="if(event_type = 'PaymentProcessed', NULL, target)",
        )
        .rows.where("""CASE event_type
        WHEN 'PaymentProcessed' THEN coalesce(last_target, 'Pending') = 'Pending'
        WHEN 'ReservationFailed' THEN coalesce(last_but_payments, 'Pending') IN ('Pending', 'Confirmed')
        ELSE true END""")
    )
    sort_key = "struct(occurred_at, event_id)"
    states = valid_transitions.groupBy("order_id").agg(
        *named(
            status=f"max_by(target, {sort_key})",
            updated_at="max(occurred_at)",
            cancellation_reason=f"max_by(reason, {sort_key}) FILTER (WHERE event_type = 'ReservationFailed')",
        )
    )
    return (
        deduplicate_orders(placed_orders, *columns)
        .join(states, "order_id", "left")
        .selectExpr(
            "order_id",
            *columns,
            "coalesce(status, 'Pending') AS status",
            "updated_at",
            "cancellation_reason",
        )
    )


def apply_line_edits(placed_orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """Apply item additions and removals to the submitted items, returning one row per order and product.

    Only additions after a product's last removal count, and they are merged at the unit price of the earliest one.
    Submitted items have a null timestamp, so they sort before every event.
    """
    line_keys = ["order_id", "product_id"]
    sort_key = "struct(occurred_at, event_id)"
    submitted = explode_order_lines(placed_orders).selectExpr(
        *line_keys,
        "unit_price",
        "quantity",
        "timestamp(NULL) AS occurred_at",
        "bigint(line_number) AS event_id",
    )
    added = (
        order_events.where("event_type = 'ItemAdded'")
        .select(*submitted.columns)
        .distinct()
    )
    additions = union_by_name([submitted, added]).where(
        f"{IS_SALE} AND unit_price >= 0"
    )
    removals = (
        order_events.where("event_type = 'ItemRemoved'")
        .groupBy(*line_keys)
        .agg(*named(removed=f"max({sort_key})"))
    )
    active_lines = join_by_key(additions, removals, line_keys).where(
        f"removed IS NULL OR {sort_key} > removed"
    )
    return active_lines.groupBy(*line_keys).agg(
        *named(unit_price=f"min_by(unit_price, {sort_key})", quantity="sum(quantity)")
    )


def totals_after_edits(placed_orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """Return each order's line count, units and total after edits, and the submitted total minus the edited total."""
    totals = (
        apply_line_edits(placed_orders, order_events)
        .groupBy("order_id")
        .agg(
            *named(
                lines="count(*)",
                units="sum(quantity)",
                amount=total("unit_price * quantity"),
            )
        )
    )
    return (
        deduplicate_orders(placed_orders, "total_amount")
        .join(totals, "order_id", "left")
        .select(
            "order_id",
            *named(
                line_count="coalesce(lines, 0)",
                total_units="coalesce(units, 0)",
                items_total=cast_to_money_total("coalesce(amount, 0)"),
                difference=cast_to_money_total("total_amount - coalesce(amount, 0)"),
            ),
        )
    )


def daily_outcomes(placed_orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """Aggregate order outcomes by order date. An order counts as failed if it is still pending after a failed payment."""
    payment_failures = (
        order_events.where("event_type = 'PaymentFailed'")
        .groupBy("order_id")
        .agg(*named(declines="count(*)"))
    )
    orders = order_states(
        placed_orders, order_events, "created_at", "total_amount"
    ).join(payment_failures, "order_id", "left")
    is_delivered = "status = 'Delivered'"
    revenue = f"sum(total_amount) FILTER (WHERE {is_delivered})"
    return orders.groupBy(*named(order_date=utc_date("created_at"))).agg(
        *named(
            total_orders="count(*)",
            completed_orders=f"count_if({is_delivered})",
            cancelled_orders="count_if(status = 'Cancelled')",
            failed_orders="count_if(status = 'Pending' AND declines > 0)",
            total_revenue=cast_to_money_total(f"coalesce({revenue}, 0)"),
            average_order_value=divide_or_null(revenue, f"count_if({is_delivered})"),
        )
    )


def search_orders(
    placed_orders: DataFrame,
    order_events: DataFrame,
    *,
    customer_id: str | None = None,
    status: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    page: int = 1,
    page_size: int = 10,
) -> DataFrame:
    """Return one page of the orders matching all given filters, newest first. ``start`` and ``end`` are inclusive.

    The status is derived only for orders that match the other filters.
    """
    if start and end and as_utc(start) > as_utc(end):
        raise ValueError("the start lies after the end")
    orders = placed_orders
    if customer_id and customer_id.strip():
        orders = orders.where(col("customer_id") == customer_id)
    if start:
        orders = orders.where(f"created_at >= {timestamp_literal(start)}")
    if end:
        orders = orders.where(f"created_at <= {timestamp_literal(end)}")
    events = (
        order_events
        if orders is placed_orders
        else lookup_by_keys(order_events, orders, "order_id")
    )
    states = order_states(orders, events, "customer_id", "created_at", "total_amount")
    if status:
        states = states.where(col("status") == status)
    return paginate(
        states.drop("updated_at", "cancellation_reason"),
        _newest_first_order("order_id"),
        page,
        page_size,
    )


def customer_history(
    records: DataFrame, customer_column: str, id_column: str
) -> DataFrame:
    """Number each customer's orders or payments by descending ``created_at``, dropping rows with a null customer."""
    customer_records = records.where(f"{customer_column} IS NOT NULL")
    history = Timelines.of(
        customer_records,
        [customer_column],
        _newest_first_order(id_column),
        drop_repeats=True,
    ).numbered("position")
    return history.rows.select(
        customer_column,
        "position",
        *(column for column in records.columns if column != customer_column),
    )


def _newest_first_order(id_column: str) -> list[str]:
    return ["-unix_micros(created_at)", id_column]
