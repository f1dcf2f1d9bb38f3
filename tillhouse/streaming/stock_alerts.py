"""Alerts for products whose available stock falls to their reorder level.

A late movement changes every subsequent balance of its product, so movements are stored in a table partitioned by
period, alongside each product's net change per period. A micro-batch recomputes only the products it contains,
starting from the period of its earliest movement; opening balances are derived from the net changes of earlier
periods. Batch processing is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import is_not_true, named
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators import stock
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.keyed import join_by_key, lookup_by_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import (
    DEFAULT_BUCKETS,
    Table,
    partition_by_bucket,
    partition_by_period,
)
from tillhouse.streaming.runtime import DEFAULT_INTERVAL, start_foreach_batch


def start_stock_alerts(
    movements_df: DataFrame,
    inventory_df: DataFrame,
    base_path: str,
    *,
    grain: str = "day",
    buckets: int = DEFAULT_BUCKETS,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a query that maintains the ``alerts`` table. ``inventory_df`` is the initial stock before any movements."""
    spark = movements_df.sparkSession
    time_partitioning = partition_by_period("moved_at", grain)
    history_table, net_changes_table = (
        Table(spark, base_path, name, time_partitioning)
        for name in ("changes", "net_changes")
    )
    alerts_table = Table(
        spark, base_path, "alerts", partition_by_bucket("product_id", buckets=buckets)
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_periods = time_partitioning.touched_by(batch_df)
        grouped_changes = time_partitioning.add_to(
            history_table.append(batch_df).read(batch_periods).distinct()
        ).groupBy("product_id", grain)
        net_changes_table.replace_partitions(
            grouped_changes.agg(
                *named(moved_at="min(moved_at)", net="sum(change)")
            ).drop(grain)
        )

        first_period = min(batch_periods, default=str(date.max))
        prior_periods = {
            period for period in history_table.partitions() if period < first_period
        }
        prior_net_df = (
            net_changes_table.read(prior_periods)
            .groupBy("product_id")
            .agg(*named(net="sum(net)"))
        )
        opening_balances_df = lookup_by_keys(inventory_df, batch_df, "product_id").join(
            prior_net_df, "product_id", "left"
        )
        opening_balances_df = materialize(
            opening_balances_df.select(
                "product_id",
                "reorder_level",
                *named(opening=f"{stock.AVAILABLE_QUANTITY} + coalesce(net, 0)"),
            )
        )
        crossings_df = stock.find_reorder_level_crossings(
            history_table.read(history_table.partitions() - prior_periods),
            opening_balances_df,
        )

        if not alerts_table.exists:
            alerts_table.replace_partitions(stock.build_low_stock_alerts(crossings_df))
            return
        affected_partitions = alerts_table.partitioning.touched_by(opening_balances_df)
        recompute_from = timestamp_literal(date.fromisoformat(first_period))
        existing_alerts_df = join_by_key(
            alerts_table.read(affected_partitions),
            opening_balances_df.select("product_id", "opening"),
            ["product_id"],
        )
        needs_recompute = (
            f"opening IS NOT NULL AND {is_not_true(f'cleared_at < {recompute_from}')}"
        )
        open_alerts_df = existing_alerts_df.where(
            f"{needs_recompute} AND alerted_at < {recompute_from}"
        ).selectExpr(
            "movement_id",
            "product_id",
            "alerted_at AS moved_at",
            "available",
            "reorder_level",
        )
        unchanged_alerts_df = existing_alerts_df.where(f"NOT ({needs_recompute})").drop(
            "opening"
        )
        alerts_table.replace_partitions(
            union_by_name(
                [
                    stock.build_low_stock_alerts(
                        union_by_name([crossings_df, open_alerts_df])
                    ),
                    unchanged_alerts_df,
                ]
            ),
            affected_partitions,
        )

    return start_foreach_batch(
        stock.available_stock_deltas(movements_df), process_batch, base_path, interval
    )


def read_stock_alerts(spark: SparkSession, base_path: str) -> DataFrame:
    """Read all alerts written by ``start_stock_alerts``, both open and cleared."""
    return Table(spark, base_path, "alerts").read()
