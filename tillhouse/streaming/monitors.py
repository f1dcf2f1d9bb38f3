"""Real-time metrics: sales per minute, top viewed products, the conversion funnel and running totals.

Each is a streaming aggregation in update mode, so a late event updates the corresponding row regardless of its age. A
micro-batch reads and rewrites only the affected partitions of the ``figures`` table. Time-based metrics are
partitioned by month, and their partition size does not depend on event volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window_time
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import named, quoted
from tillhouse.functions.money import total
from tillhouse.functions.times import as_utc, timestamp_literal, shift_timestamp
from tillhouse.operators import behaviour, monitoring, orders
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import (
    DEFAULT_BUCKETS,
    Partitioning,
    Table,
    partition_by_bucket,
    partition_by_period,
)
from tillhouse.streaming.runtime import (
    DEFAULT_INTERVAL,
    drop_repeats,
    start_foreach_batch,
    start_upserts,
    with_optional_watermark,
)

_HOURS_PER_STATE_ROW = 8


def read_monitor(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the current metrics of the monitor that writes to ``base_path``."""
    return _get_metrics_table(spark, base_path).read()


def start_sales_per_minute(
    bronze_df: DataFrame,
    base_path: str,
    *,
    interval: str | None = DEFAULT_INTERVAL,
    horizon: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains per-minute revenue, order count and average order value from the raw sales feed."""
    sales_df = monitoring.sales_per_minute(
        with_optional_watermark(
            monitoring.raw_sales(bronze_df), "event_timestamp", horizon
        )
    )
    metrics_table = _get_metrics_table(
        bronze_df.sparkSession, base_path, partition_by_period("minute_start")
    )
    return start_upserts(sales_df, ["minute_start"], metrics_table, base_path, interval)


def read_recent_sales(
    spark: SparkSession,
    base_path: str,
    now: datetime,
    lookback: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Read the per-minute sales whose ``minute_start`` is in ``[now - lookback, now)``."""
    metrics_table = _get_metrics_table(spark, base_path)
    first_month = str(as_utc(now - lookback).date().replace(day=1))
    sales_df = metrics_table.read(
        {month for month in metrics_table.partitions() if month >= first_month}
    )
    return sales_df.where(
        f"minute_start >= {timestamp_literal(now - lookback)} AND minute_start < {timestamp_literal(now)}"
    )


def start_top_viewed(
    events_df: DataFrame,
    base_path: str,
    *,
    count: int = 10,
    interval: str | None = DEFAULT_INTERVAL,
    horizon: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the top viewed products over a one-hour window sliding every 15 minutes.

    View counts never decrease, so a window's new top N can be computed from its stored top N and the top N of its
    updated counts.
    """
    ranking_table = _get_metrics_table(
        events_df.sparkSession, base_path, partition_by_period("window_end")
    )
    window_cols = ["window_end"]
    product_cols = ["product_id", "product_name"]

    def update_ranking(batch_df: DataFrame) -> None:
        top_df = behaviour.rank_views(batch_df, window_cols, count)
        if ranking_table.exists:
            top_df = materialize(top_df)
            candidates_df = ranking_table.read(
                ranking_table.partitioning.touched_by(top_df)
            ).unionByName(top_df)
            latest_df = candidates_df.groupBy(*window_cols, *product_cols).agg(
                *named(view_count="max(view_count)")
            )
            top_df = behaviour.rank_views(latest_df, window_cols, count)
        ranking_table.replace_partitions(top_df)

    counts_df = _count_trailing_hour_events(
        behaviour.product_views(events_df), ["event_id"], product_cols, horizon
    )
    return start_foreach_batch(
        counts_df.withColumnRenamed("count", "view_count"),
        update_ranking,
        base_path,
        interval,
    )


def start_funnel(
    events_df: DataFrame,
    orders_df: DataFrame,
    base_path: str,
    *,
    interval: str | None = DEFAULT_INTERVAL,
    horizon: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains event counts per funnel stage over a one-hour window sliding every 15 minutes."""
    funnel_events_df = behaviour.funnel_events(events_df, orders_df)
    # Encode each stage as its ordinal, which is smaller to shuffle than its name.
    encoded_df = funnel_events_df.select(
        *named(stage_order=behaviour.STAGE_ORDER), "event_time", "event_id", "order_id"
    )
    stage_expr = f"elt(stage_order, {', '.join(map(quoted, behaviour.FUNNEL_STAGES))})"
    funnel_df = _count_trailing_hour_events(
        encoded_df, ["event_id", "order_id"], ["stage_order"], horizon
    ).selectExpr(
        "window_end", f"{stage_expr} AS stage", "stage_order", "count AS event_count"
    )
    metrics_table = _get_metrics_table(
        events_df.sparkSession, base_path, partition_by_period("window_end")
    )
    return start_upserts(
        funnel_df, ["window_end", "stage"], metrics_table, base_path, interval
    )


def start_running_metrics(
    orders_df: DataFrame,
    base_path: str,
    *,
    buckets: int = DEFAULT_BUCKETS,
    interval: str | None = DEFAULT_INTERVAL,
    horizon: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains order count and revenue per day, customer and product.

    The output table is bucketed by key into ``buckets`` partitions.
    """
    projected_df = orders_df.select(
        "order_id", "created_at", "customer_id", "total_amount", "items"
    )
    deduped_df = drop_repeats(
        orders.drop_item_names(projected_df),
        ["order_id"],
        "created_at",
        horizon,
        thin_locally=True,
    )
    contributions_df = orders.compute_revenue_contributions(deduped_df)
    keys = ["dimension", "dimension_value"]
    totals_df = contributions_df.groupBy(*keys).agg(
        *named(order_count="sum(orders)", revenue=total("revenue"))
    )
    metrics_table = _get_metrics_table(
        orders_df.sparkSession, base_path, partition_by_bucket(*keys, buckets=buckets)
    )
    return start_upserts(totals_df, keys, metrics_table, base_path, interval)


def _get_metrics_table(
    spark: SparkSession, base_path: str, partitioning: Partitioning | None = None
) -> Table:
    return Table(spark, base_path, "figures", partitioning)


def _count_trailing_hour_events(
    events_df: DataFrame, id_cols: list[str], group_cols: list[str], horizon: str | None
) -> DataFrame:
    """Count distinct events per ``window_end``. Unlike Spark's windows, the trailing hour is end-inclusive.

    Every event falls into four sliding windows. Each state row holds the counts for a run of consecutive windows, so
    an event updates one or two rows instead of four. A run is keyed by its ``window_time`` (its last instant), which
    is smaller than Spark's window struct and, unlike the window start, preserves the watermark needed for state
    eviction when ``horizon`` is set.
    """
    hour_secs, step_secs = 3600, 900
    shifted_df = events_df.withColumn(
        "event_time", expr(shift_timestamp("event_time", -timedelta(microseconds=1)))
    )
    run_secs = hour_secs + (_HOURS_PER_STATE_ROW - 1) * step_secs
    slide_secs = _HOURS_PER_STATE_ROW * step_secs
    windowed_df = (
        drop_repeats(shifted_df, id_cols, "event_time", horizon, thin_locally=True)
        .select(
            "*",
            *named(
                run=f"window(event_time, '{run_secs} seconds', '{slide_secs} seconds')"
            ),
        )
        .withColumn("run", window_time("run"))
    )
    run_start_expr = f"(unix_seconds(run) + 1 - {run_secs})"
    elapsed_expr = f"unix_seconds(event_time) - {run_start_expr}"
    count_exprs = (
        f"count_if({elapsed_expr} BETWEEN {offset} AND {offset + hour_secs - 1})"
        for offset in range(0, slide_secs, step_secs)
    )
    run_counts_df = windowed_df.groupBy("run", *group_cols).agg(
        *named(counts=f"array({', '.join(count_exprs)})")
    )
    return (
        run_counts_df.selectExpr(
            "run", *group_cols, "posexplode(counts) AS (place, count)"
        )
        .where("count > 0")
        .selectExpr(
            f"timestamp_seconds({run_start_expr} + {hour_secs} + {step_secs} * place) AS window_end",
            *group_cols,
            "count",
        )
    )
