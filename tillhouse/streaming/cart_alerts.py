"""Abandoned cart alerts for add-to-cart events that are not followed by an order within a timeout.

A watermarked join would drop late orders and could not retract alerts. Instead, cart additions and orders are stored
in a table partitioned by period, and each micro-batch recomputes only the periods affected by its events or by the
advancing clock. An alert is raised once the clock reaches its deadline, and retracted if an order placed within the
timeout arrives late.

The clock is the maximum of ``least(event_time, received_at)`` over all behaviour events, so a future-dated event
cannot trigger timeouts early.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import shift_timestamp, utc_period_start
from tillhouse.operators.carts import ABANDONED_AFTER, flag_follow_up_orders
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.readers import create_local_dataframe
from tillhouse.sources.tables import Partitioning, Table, partition_by_period
from tillhouse.streaming.runtime import DEFAULT_INTERVAL, start_foreach_batch


class CartAlerts:
    """Maintains the ``alerts`` table in ``base_dir``, along with its events table, clock table and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        timeout: timedelta = ABANDONED_AFTER,
        grain: str = "day",
    ):
        if not timedelta(0) < timeout <= timedelta(days=1):
            raise ValueError("the wait must be positive and at most a day")
        self._spark = spark
        self._folder = base_dir
        self._wait = timeout
        self._grain = grain
        self._events = Table(
            spark, base_dir, "events", partition_by_period("moment", grain)
        )
        self._alerts = Table(
            spark, base_dir, "alerts", partition_by_period("added_at", grain)
        )
        self._clock = Table(
            spark,
            base_dir,
            "clock",
            Partitioning("reading", "'latest'", has_few_values=True),
        )

    def start(
        self,
        behaviour_events: DataFrame,
        placed_orders: DataFrame,
        *,
        interval: str | None = DEFAULT_INTERVAL,
    ) -> StreamingQuery:
        """Start the query that consumes both streams and raises or retracts alerts."""
        events = union_by_name(
            [
                behaviour_events.selectExpr(
                    "event_id",
                    "customer_id",
                    "product_id",
                    "event_time AS moment",
                    "if(event_type = 'AddToCart', 'addition', NULL) AS kind",
                    "least(event_time, received_at) AS tick",
                ),
                placed_orders.selectExpr(
                    "customer_id", "created_at AS moment", "'order' AS kind"
                ),
            ]
        )
        return start_foreach_batch(events, self._advance, self._folder, interval)

    def finish(self) -> None:
        """Expire all pending timeouts at the end of the input. The stream can still be restarted later."""
        if self._clock.exists:
            self._judge(
                self._periods_between(
                    self._read_clock(self._clock.read())[1], str(date.max)
                ),
                "true",
            )

    def read(self) -> DataFrame:
        """Return the currently active alerts."""
        return self._alerts.read()

    def _advance(self, batch_df: DataFrame) -> None:
        """Process a micro-batch. Replays are safe: duplicate events count once and the clock is updated last."""
        new_events = batch_df.where("kind IS NOT NULL").drop("tick")
        self._events.append(new_events)
        previous_clock_df = (
            self._clock.read()
            if self._clock.exists
            else create_local_dataframe(self._spark, [], "tick timestamp")
        )
        _, previous_open_period = self._read_clock(previous_clock_df)
        clock_expr, current_open_period = self._read_clock(
            batch_df.select("tick").union(previous_clock_df)
        )
        lookback_bounds = new_events.selectExpr(
            f"explode(array(moment, {shift_timestamp('moment', -self._wait)})) AS moment"
        )
        affected_periods = self._events.partitioning.touched_by(
            lookback_bounds
        ) | self._periods_between(previous_open_period, current_open_period)
        self._judge(affected_periods, f"deadline <= {clock_expr}")
        self._clock.replace_partitions(self._spark.sql(f"SELECT {clock_expr} AS tick"))

    def _read_clock(self, ticks_df: DataFrame) -> tuple[str, str]:
        """Return the latest ``tick`` as a SQL expression, and the earliest period that can have pending timeouts."""
        open_period_expr = utc_period_start(
            shift_timestamp("max(tick)", -self._wait), self._grain
        )
        latest_micros, open_period = ticks_df.selectExpr(
            "unix_micros(max(tick))", f"string({open_period_expr})"
        ).first()
        return (
            ("timestamp(NULL)", "")
            if latest_micros is None
            else (f"timestamp_micros({latest_micros}L)", open_period)
        )

    def _periods_between(self, start_period: str, end_period: str) -> set[str]:
        return {
            period
            for period in self._events.partitions()
            if start_period <= period <= end_period
        }

    def _judge(self, periods: set[str], due_condition: str) -> None:
        stored_periods = sorted(self._events.partitions())
        next_periods = {
            next_period
            for period, next_period in zip(stored_periods, stored_periods[1:])
            if period in periods
        }
        additions = (
            self._events.read(periods)
            .where("kind = 'addition'")
            .selectExpr("event_id", "customer_id", "product_id", "moment AS added_at")
        )
        orders = (
            self._events.read(periods | next_periods)
            .where("kind = 'order'")
            .selectExpr("customer_id", "moment AS created_at")
        )
        flagged_df = flag_follow_up_orders(additions.distinct(), orders, self._wait)
        self._alerts.replace_partitions(
            flagged_df.where(f"NOT ordered AND {due_condition}").drop("ordered"),
            periods,
        )
