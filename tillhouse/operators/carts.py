"""Shopping cart transformations: cart contents, checkout and abandonment."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.columns import is_not_true, named
from tillhouse.functions.money import cast_to_money_total, total, sum_or_zero
from tillhouse.functions.text import is_guid
from tillhouse.functions.times import (
    floor_timestamp,
    timestamp_literal,
    to_micros,
    micros_between,
    shift_timestamp,
)
from tillhouse.operators.keyed import join_by_key
from tillhouse.operators.timelines import Timelines
from tillhouse.operators.validation import CART_ITEM_RULES, passes_all_rules
from tillhouse.sources.scratch import materialize

TAX_RATE = Decimal("0.08")
ABANDONED_AFTER = timedelta(minutes=30)

_MINUTE = timedelta(minutes=1)
_EVENT_ORDER = ("event_time", "event_id")


def cart_lines(behaviour_events: DataFrame) -> DataFrame:
    """Return each customer's current cart lines after applying all cart events.

    A line aggregates the additions made since the cart was last emptied and the product was last removed, taking its
    name and price from the earliest. Its quantity is the sum of those additions or, if ``SetQuantity`` overrode it,
    the last quantity set plus any later additions. Using only aggregates avoids replaying a customer's events in a
    single task.
    """
    line_keys = ["customer_id", "product_id"]
    events = behaviour_events.selectExpr("*", "struct(event_time, event_id) AS place")
    additions = (
        events.where(
            f"event_type = 'AddToCart' AND {passes_all_rules(CART_ITEM_RULES)}"
        )
        .select(*line_keys, "product_name", "price", "quantity", "place")
        .distinct()
    )
    last_resets = (
        events.where("event_type IN ('ClearCart', 'Purchase')")
        .groupBy("customer_id")
        .agg(*named(emptied="max(place)"))
    )
    last_edits = (
        events.where("event_type IN ('RemoveItem', 'SetQuantity')")
        .groupBy(*line_keys)
        .agg(
            *named(
                removed="max(place) FILTER (WHERE event_type = 'RemoveItem')",
                last_set="max(struct(place, quantity)) FILTER (WHERE event_type = 'SetQuantity' AND quantity > 0)",
            )
        )
    )
    since_reset = (
        join_by_key(additions, last_resets, ["customer_id"])
        .where(is_not_true("place < emptied"))
        .drop("emptied")
    )
    active_additions = join_by_key(since_reset, last_edits, line_keys).where(
        is_not_true("place < removed")
    )
    is_overridden = "place < last_set.place"
    return active_additions.groupBy(*line_keys).agg(
        *named(
            product_name="min_by(product_name, place)",
            price="min_by(price, place)",
            quantity=f"sum(if({is_overridden}, 0, quantity)) + max(if({is_overridden}, last_set.quantity, 0))",
        )
    )


def cart_totals(lines: DataFrame, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """Compute each cart's size, subtotal and tax, plus the line count and amount eligible for an order request."""
    line_amount = "price * quantity"
    tax = cast_to_money_total(
        f"CAST(sum({line_amount}) AS decimal(30,2)) * {Decimal(str(tax_rate)):f}"
    )
    return lines.groupBy("customer_id").agg(
        *named(
            line_count="count(*)",
            total_units="sum(quantity)",
            subtotal=total(line_amount),
            tax=tax,
            total_with_tax=cast_to_money_total(f"sum({line_amount}) + {tax}"),
            request_lines=f"count_if({is_guid('product_id')})",
            request_amount=sum_or_zero(
                f"if({is_guid('product_id')}, {line_amount}, NULL)"
            ),
        )
    )


def checkout_requests(lines: DataFrame) -> DataFrame:
    """Build one order request per cart, excluding lines whose product ID is not a GUID.

    If a quantity overflows the order item's integer type, ``refusal`` is set and ``items`` is null.
    """
    item_struct = "struct(product_id, product_name, price AS unit_price, try_cast(quantity AS int) AS quantity)"
    has_overflow = f"any({is_guid('product_id')} AND try_cast(quantity AS int) IS NULL)"
    return lines.groupBy("customer_id").agg(
        *named(
            items=f"if({has_overflow}, NULL, sort_array(collect_list({item_struct}) FILTER (WHERE {is_guid('product_id')})))",
            refusal=f"if({has_overflow}, 'quantity_too_large', NULL)",
        )
    )


def abandonment_facts(behaviour_events: DataFrame) -> DataFrame:
    """Return one row per abandonment of a non-empty cart, with its ``items`` and ``total_value`` at that time.

    Each customer's abandonments get a sequence number (``turn``). Each version of a cart line is valid for a range of
    those numbers and is exploded over that range only, so the cost is proportional to the output size.
    """
    cart_events = behaviour_events.where(f"""
        event_type IN ('Abandon', 'ClearCart', 'Purchase', 'RemoveItem') OR event_type = 'SetQuantity' AND quantity > 0
        OR event_type = 'AddToCart' AND {passes_all_rules(CART_ITEM_RULES)}""").drop(
        "received_at", "category", "source"
    )
    events = materialize(
        Timelines.of(cart_events, ["customer_id"], _EVENT_ORDER, drop_repeats=True)
        .running_sums(
            turn="int(event_type = 'Abandon')",
            cart="int(event_type IN ('ClearCart', 'Purchase'))",
        )
        .rows
    )
    abandonments = events.where("event_type = 'Abandon'")
    last_abandonments = abandonments.groupBy("customer_id", "cart").agg(
        *named(last_turn="max(turn)")
    )
    edits = events.where("event_type IN ('AddToCart', 'SetQuantity', 'RemoveItem')")
    line_history = _build_line_history(
        join_by_key(edits, last_abandonments, ["customer_id", "cart"], "inner").where(
            "turn < last_turn"
        )
    )
    abandoned_items = line_history.where("turn < until").selectExpr(
        "customer_id", "item", "explode(sequence(turn + 1, until)) AS turn"
    )
    cart_snapshots = abandoned_items.groupBy("customer_id", "turn").agg(
        *named(
            items="sort_array(collect_list(item))",
            total_value=total("item.price * item.quantity"),
        )
    )
    return abandonments.join(cart_snapshots, ["customer_id", "turn"]).selectExpr(
        "event_id",
        "customer_id",
        "session_id",
        "event_time AS abandoned_at",
        "items",
        "total_value",
    )


def cart_additions(behaviour_events: DataFrame) -> DataFrame:
    """Return all ``AddToCart`` events, including invalid ones, with the event time as ``added_at``."""
    additions = behaviour_events.where("event_type = 'AddToCart'")
    return additions.selectExpr(
        "event_id", "customer_id", "product_id", "event_time AS added_at"
    )


def abandoned_carts(
    behaviour_events: DataFrame,
    placed_orders: DataFrame,
    now: datetime,
    lookback: timedelta = ABANDONED_AFTER,
) -> DataFrame:
    """Return cart additions in the lookback window from customers who placed no order anywhere in that window."""
    window_start = timestamp_literal(now - lookback)
    additions = (
        cart_additions(behaviour_events)
        .where(f"added_at > {window_start}")
        .drop("event_id")
        .distinct()
    )
    order_counts = (
        placed_orders.where(f"created_at > {window_start} AND customer_id IS NOT NULL")
        .groupBy("customer_id")
        .count()
    )
    elapsed_micros = micros_between(
        floor_timestamp("added_at", _MINUTE),
        floor_timestamp(timestamp_literal(now), _MINUTE),
    )
    abandoned = (
        join_by_key(additions, order_counts, ["customer_id"])
        .where("count IS NULL")
        .drop("count")
    )
    return abandoned.select(
        "*",
        *named(minutes_since_abandonment=f"{elapsed_micros} DIV {to_micros(_MINUTE)}"),
    )


def flag_follow_up_orders(
    additions: DataFrame, orders: DataFrame, timeout: timedelta = ABANDONED_AFTER
) -> DataFrame:
    """Add a ``deadline`` and an ``ordered`` flag, true if the customer ordered between ``added_at`` and the deadline.

    Time is split into buckets of length ``timeout``, so each window spans the end of one bucket and the start of the
    next. Only the last order in the first bucket and the first order in the second need checking, so each addition
    joins to at most one row.
    """
    order_bucket = floor_timestamp("created_at", timeout)
    bucketed_orders = orders.where("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "created_at",
        f"stack(2, {order_bucket}, true, {shift_timestamp(order_bucket, -timeout)}, false) AS (slot, is_own)",
    )
    boundary_orders = bucketed_orders.groupBy("customer_id", "slot").agg(
        *named(
            last_in_slot="max(created_at) FILTER (WHERE is_own)",
            first_in_next="min(created_at) FILTER (WHERE NOT is_own)",
        )
    )
    bucketed_additions = additions.select(
        "*",
        *named(
            deadline=shift_timestamp("added_at", timeout),
            slot=floor_timestamp("added_at", timeout),
        ),
    )
    return join_by_key(
        bucketed_additions, boundary_orders, ["customer_id", "slot"]
    ).selectExpr(
        *additions.columns,
        "deadline",
        "(last_in_slot >= added_at OR first_in_next <= deadline) IS TRUE AS ordered",
    )


def _build_line_history(edits: DataFrame) -> DataFrame:
    """Return the line's state (``item``) after each edit that leaves it in the cart.

    ``until`` is the sequence number of the last abandonment for which that state is valid.
    """
    is_new_line = "event_type = 'AddToCart' AND was_in_cart IS NOT TRUE"
    product_details = f"if({is_new_line}, struct(product_name, price), NULL)"
    # Quantity is the running total of added units plus an offset, recomputed for a new line or on SetQuantity.
    quantity_offset = (
        f"if({is_new_line} OR event_type = 'SetQuantity', quantity - added, NULL)"
    )
    timelines = (
        Timelines.of(edits, ["customer_id", "cart", "product_id"], _EVENT_ORDER)
        .running_sums(added="if(event_type = 'AddToCart', quantity, 0)")
        .previous(
            was_in_cart="if(event_type = 'SetQuantity', NULL, event_type = 'AddToCart')"
        )
        .previous(earlier_terms=product_details, earlier_correction=quantity_offset)
        .following(next_turn="turn")
    )
    in_cart = timelines.rows.where(
        "event_type = 'AddToCart' OR event_type = 'SetQuantity' AND was_in_cart"
    )
    lines = in_cart.select(
        "*",
        *named(
            terms=f"coalesce({product_details}, earlier_terms)",
            units=f"added + coalesce({quantity_offset}, earlier_correction)",
        ),
    )
    return lines.select(
        "customer_id",
        "turn",
        *named(
            until="coalesce(next_turn, last_turn)",
            item="struct(product_id, terms.product_name, terms.price, units AS quantity)",
        ),
    )
