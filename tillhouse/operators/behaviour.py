"""Clickstream analytics: product views, sessions, funnels, conversion, active customers and channel attribution."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named, quoted
from tillhouse.functions.money import divide_or_zero, total, sum_or_zero
from tillhouse.functions.times import (
    in_lookback,
    shift_timestamp,
    utc_date,
    utc_period_start,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.operators.timelines import Timelines

FUNNEL_STAGES = ("View", "AddToCart", "Purchase")
STAGE_ORDER = (
    f"int(array_position(array({', '.join(map(quoted, FUNNEL_STAGES))}), stage))"
)

# Default values for missing view properties.
VIEW_DEFAULTS = {
    "product_name": "Unknown",
    "category": "Uncategorized",
    "source": "Direct",
}

# Window length of each activity metric, in calendar days.
ACTIVITY_WINDOW_DAYS = {"daily_active": 1, "weekly_active": 7, "monthly_active": 30}


def capture_product_views(behaviour: DataFrame) -> DataFrame:
    """Convert view events to behaviour facts with a property map. Generated session ids are deterministic."""
    views = behaviour.where("event_type = 'View'").select(
        "event_id",
        "event_time",
        "customer_id",
        "product_id",
        "session_id",
        *VIEW_DEFAULTS,
    )
    properties = ", ".join(
        f"'{name}', coalesce({name}, '{default}')"
        for name, default in VIEW_DEFAULTS.items()
    )
    return views.distinct().selectExpr(
        "event_id",
        "'ProductView' AS event_type",
        "event_time AS viewed_at",
        "customer_id",
        "product_id",
        "coalesce(session_id, concat('view-', event_id, '-', hex(xxhash64(customer_id, event_time)))) AS session_id",
        "session_id IS NULL AS session_generated",
        f"map({properties}) AS properties",
    )


def product_conversion(behaviour: DataFrame) -> DataFrame:
    """Aggregate views, cart additions, purchases, revenue and conversion rate (purchases per 100 views) by product."""
    events = behaviour.where(
        "product_id IS NOT NULL AND event_type IN ('View', 'AddToCart', 'Purchase')"
    )
    events = events.select(
        "event_id", "product_id", "event_type", "price", "quantity"
    ).distinct()
    view_count = "count_if(event_type = 'View')"
    purchase_count = "count_if(event_type = 'Purchase')"
    return events.groupBy("product_id").agg(
        *named(
            view_count=view_count,
            add_to_cart_count="count_if(event_type = 'AddToCart')",
            purchase_count=purchase_count,
            revenue=sum_or_zero("if(event_type = 'Purchase', price * quantity, NULL)"),
            conversion_rate=f"{divide_or_zero(purchase_count, view_count)} * 100",
        )
    )


def shopping_visits(
    behaviour: DataFrame, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each customer's events and return each session's channel, revenue and ``stage_reached``.

    Inactivity longer than ``session_gap`` starts a new session. ``stage_reached`` is the number of funnel stages
    (view, cart addition, purchase) completed in order within the session.
    """
    events = behaviour.select(
        "customer_id",
        "event_time",
        "event_id",
        "event_type",
        "source",
        *named(amount="if(event_type = 'Purchase', price * quantity, NULL)"),
    )
    is_view = "event_type = 'View'"
    is_add_after_view = "event_type = 'AddToCart' AND last_viewed = visit"
    sessionized = (
        Timelines.of(
            events, ["customer_id"], ["event_time", "event_id"], drop_repeats=True
        )
        .previous(last_seen="event_time")
        .running_sums(
            visit=f"int(event_time > {shift_timestamp('last_seen', session_gap)})"
        )
        .previous(last_viewed=f"if({is_view}, visit, NULL)")
        .previous(last_added=f"if({is_add_after_view}, visit, NULL)")
    )
    return (
        sessionized.rows.groupBy("customer_id", "visit")
        .agg(
            *named(
                started_at="min(event_time)",
                ended_at="max(event_time)",
                event_count="count(*)",
                channel=f"min_by(coalesce(source, 'Direct'), struct(event_time, event_id)) FILTER (WHERE {is_view})",
                stage_reached=f"""max(CASE WHEN event_type = 'Purchase' AND last_added = visit THEN 3
                                   WHEN {is_add_after_view} THEN 2 WHEN {is_view} THEN 1 ELSE 0 END)""",
                revenue=sum_or_zero("amount"),
            )
        )
        .drop("visit")
    )


def product_views(behaviour: DataFrame) -> DataFrame:
    """Return the view events without deduplicating them."""
    return behaviour.where("event_type = 'View'").select(
        "event_id", "event_time", "product_id", "product_name"
    )


def rank_views(
    view_counts: DataFrame, partition_by: Sequence[str], top_n: int
) -> DataFrame:
    """Return the top products by view count in each partition, breaking ties by product id and name."""
    order_by = "view_count DESC, product_id NULLS LAST, product_name NULLS LAST"
    ranked = top_n_per_key(view_counts, partition_by, order_by, top_n)
    return ranked.select(
        *partition_by, "position", "product_id", "product_name", "view_count"
    )


def top_viewed_products(
    behaviour: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(hours=1),
    top_n: int = 10,
) -> DataFrame:
    """Return the most viewed products in the lookback window ending at ``now``."""
    views = (
        product_views(behaviour)
        .where(in_lookback("event_time", now, lookback))
        .distinct()
    )
    return rank_views(
        views.groupBy("product_id", "product_name").agg(*named(view_count="count(*)")),
        [],
        top_n,
    )


def funnel_events(behaviour: DataFrame, placed_orders: DataFrame) -> DataFrame:
    """Union views, cart additions and orders into events labelled by funnel ``stage``, without deduplicating them."""
    browsing_events = behaviour.where("event_type IN ('View', 'AddToCart')")
    return union_by_name(
        [
            browsing_events.selectExpr("event_type AS stage", "event_time", "event_id"),
            placed_orders.selectExpr(
                "'Purchase' AS stage", "created_at AS event_time", "order_id"
            ),
        ]
    )


def conversion_funnel(
    behaviour: DataFrame,
    placed_orders: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Count distinct events (not customers) per funnel stage in the lookback window ending at ``now``."""
    events = (
        funnel_events(behaviour, placed_orders)
        .where(in_lookback("event_time", now, lookback))
        .distinct()
    )
    return events.groupBy("stage").agg(
        *named(stage_order=STAGE_ORDER, event_count="count(*)")
    )


def active_customers(behaviour: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for each date with activity.

    Events are scanned once to build a HyperLogLog sketch per day, and longer windows union the daily sketches. The
    default precision has a standard error below 1%. Ids are hashed first because sketches ignore empty strings.
    """
    daily_sketches = behaviour.groupBy(*named(day=utc_date("event_time"))).agg(
        *named(customers=f"hll_sketch_agg(xxhash64(customer_id), {precision_bits})")
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(ACTIVITY_WINDOW_DAYS.values()) - 1})) AS age"
    )
    estimates = exploded.groupBy(*named(activity_date="day + age")).agg(
        *named(
            has_activity="min(age) = 0",
            **{
                name: f"hll_sketch_estimate(hll_union_agg(customers) FILTER (WHERE age < {window_days}))"
                for name, window_days in ACTIVITY_WINDOW_DAYS.items()
            },
        )
    )
    return estimates.where("has_activity").drop("has_activity")


def revenue_attribution(
    placed_orders: DataFrame,
    behaviour: DataFrame,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Aggregate orders and revenue by month and channel, using last-touch attribution within the lookback window.

    Views and orders are merged into one timeline per customer. A view sorts before an order with the same timestamp.
    """
    views = behaviour.where(
        "event_type = 'View' AND customer_id IS NOT NULL"
    ).selectExpr(
        "customer_id",
        "event_time",
        "event_id",
        f"coalesce(source, '{VIEW_DEFAULTS['source']}') AS source",
    )
    orders = placed_orders.selectExpr(
        "customer_id", "created_at AS event_time", "order_id", "total_amount"
    )
    order_by = ["event_time", "order_id", "event_id"]
    with_last_touch = (
        Timelines.of(
            union_by_name([views, orders]), ["customer_id"], order_by, drop_repeats=True
        )
        .previous(touch="if(order_id IS NULL, struct(event_time, source), NULL)")
        .rows.where("order_id IS NOT NULL")
    )
    return with_last_touch.groupBy(
        *named(
            month_start=utc_period_start("event_time", "month"),
            channel=f"if(touch.event_time >= {shift_timestamp('event_time', -lookback)}, touch.source, 'Unattributed')",
        )
    ).agg(*named(order_count="count(*)", revenue=total("total_amount")))
