"""Skew-tolerant window functions that stay parallel when one key holds a large share of the rows.

A standard window sends all rows of a key to one task. This module first detects hot keys from a small sample and
uses the sampled rows as boundaries to range-partition those keys into slices. Windows then run per slice, and
per-slice aggregates are merged in to account for the key's other slices. Other keys are not split, and without hot
keys the plan is a standard window. The sample also provides a row count estimate, so larger tables get more tasks
rather than larger tasks. Sampling only affects partitioning, never the results.

The sample has at most ``MAX_CUTS`` rows. This bounds the number of hot keys and slices, and therefore the size of
everything this module collects or broadcasts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, rand

from tillhouse.functions.columns import named, named_without_pushdown
from tillhouse.sources.scratch import materialize

SLICE_ROWS_SETTING = "spark.tillhouse.sliceRows"
DEFAULT_SLICE_ROWS = 20_000
TASK_ROWS_SETTING = "spark.tillhouse.taskRows"
DEFAULT_TASK_ROWS = 250_000
MAX_CUTS = 50_000

# On a large cluster, this many tasks apply a local limit to the sample, bounding the input of the final merge task.
_SAMPLE_LIMIT_TASKS = 32

# A row's slice index within its hot key; null for rows of other keys.
SLICE_COLUMN = "_slice"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the target mean rows per slice. Slices are larger if the table exceeds ``MAX_CUTS`` times this size."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class Timelines:
    """Rows ordered within each key for window operations. Chained operations share one shuffle by key and slice."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_hot_keys: bool
    # Partition count for the pending shuffle; None once it is in the plan, or if Spark's default is sufficient.
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        drop_repeats: bool = False,
        rows_per_slice: int | None = None,
    ) -> "Timelines":
        """Create timelines partitioned by ``keys`` and sorted ascending by ``order_by``, which must have no ties.

        This eagerly scans ``df`` once to sample it. Without keys, the whole table is one timeline. With
        ``drop_repeats``, exact duplicate rows are removed.
        """
        spark = df.sparkSession
        keys = tuple(keys)
        order_by = tuple(order_by)
        rows_per_slice = rows_per_slice or get_slice_rows(spark)
        key_stats = _sample_keys(df, keys, order_by, rows_per_slice).toArrow()
        hot_keys = key_stats.filter(pc.greater(key_stats["hits"], 1))
        boundaries = hot_keys.select(["_key", "_cuts"])
        estimated_duplicates = (
            pc.max(hot_keys["copies"]).as_py() or 0
        ) * rows_per_slice
        num_partitions = _estimate_partition_count(
            spark, _estimate_row_count(key_stats, rows_per_slice)
        )
        # Deduplication normally reuses the shuffle by slice. A heavily duplicated row cannot be split across slices,
        # so in that case deduplicate first: all rows of a small table, or only the boundary rows of a large one.
        if drop_repeats and estimated_duplicates and not num_partitions:
            df, drop_repeats = df.distinct(), False
        elif drop_repeats and estimated_duplicates > _get_task_rows(spark):
            df = _deduplicate_boundary_rows(
                df, keys, order_by, spark.createDataFrame(boundaries)
            )
        if boundaries.num_rows:
            max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
            df = _assign_slices(
                df, keys, order_by, spark.createDataFrame(boundaries), max_boundaries
            )
        partition_columns = (*keys, SLICE_COLUMN) if boundaries.num_rows else keys
        if drop_repeats:
            df = _repartition_by(df, partition_columns, num_partitions).distinct()
            num_partitions = None
        return cls(df, keys, order_by, boundaries.num_rows > 0, num_partitions)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal slice column."""
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: str) -> "Timelines":
        """Filter the rows; subsequent operations only see those matching ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def numbered(self, column_name: str) -> "Timelines":
        """Add a 1-based row number within each key."""
        return self.running_sums(**{column_name: "1"})

    def running_sums(self, **exprs: str) -> "Timelines":
        """Add the running sum of each expression per key, including the current row; nulls count as 0."""
        row_window = self._window("UNBOUNDED PRECEDING AND CURRENT ROW")
        slice_window = self._slices_before()
        return self._scan(
            within={
                name: f"coalesce(sum({expr}) {row_window}, 0)"
                for name, expr in exprs.items()
            },
            per_slice={name: f"sum({expr})" for name, expr in exprs.items()},
            carried={name: f"sum({name}) {slice_window}" for name in exprs},
            combine="{within} + coalesce({carried}, 0)",
        )

    def previous(self, **exprs: str) -> "Timelines":
        """Add the previous non-null value of each expression per key, like ``lag`` ignoring nulls."""
        return self._nearest(exprs, "ASC", "max_by")

    def following(self, **exprs: str) -> "Timelines":
        """Add the next non-null value of each expression per key, like ``lead`` ignoring nulls."""
        return self._nearest(exprs, "DESC", "min_by")

    def lowest(self, **exprs: str) -> "Timelines":
        """Add the minimum of each expression over all rows of the key."""
        return self._scan(
            within={
                name: f"min({expr}) OVER ({self._partition()})"
                for name, expr in exprs.items()
            },
            per_slice={name: f"min({expr})" for name, expr in exprs.items()},
            carried={name: f"min({name}) OVER (PARTITION BY _key)" for name in exprs},
            combine="coalesce({carried}, {within})",
        )

    def _nearest(
        self, exprs: Mapping[str, str], direction: str, agg_func: str
    ) -> "Timelines":
        row_window = self._window("UNBOUNDED PRECEDING AND 1 PRECEDING", direction)
        slice_window = self._slices_before(direction)
        sort_key = _as_struct(self.order)
        return self._scan(
            within={
                name: f"last({expr}, true) {row_window}" for name, expr in exprs.items()
            },
            per_slice={
                name: f"{agg_func}({expr}, {sort_key}) FILTER (WHERE {expr} IS NOT NULL)"
                for name, expr in exprs.items()
            },
            carried={name: f"last({name}, true) {slice_window}" for name in exprs},
            combine="coalesce({within}, {carried})",
        )

    def _scan(
        self,
        within: Mapping[str, str],
        per_slice: Mapping[str, str],
        carried: Mapping[str, str],
        combine: str,
    ) -> "Timelines":
        """Evaluate the ``within`` windows per slice and merge in cross-slice results using the ``combine`` template.

        ``per_slice`` aggregates each slice, and ``carried`` holds the window expressions over those aggregates.
        """
        df = (
            _repartition_by(self.sliced, self._partition_columns(), self.tasks)
            if self.tasks
            else self.sliced
        )
        windowed = df.select("*", *named(**within))
        if not self.has_hot_keys:
            return replace(self, sliced=windowed, tasks=None)
        key = named(_key=_as_struct(self.keys))
        slice_aggregates = (
            self.sliced.where(f"{SLICE_COLUMN} IS NOT NULL")
            .groupBy(*key, SLICE_COLUMN)
            .agg(*named(**per_slice))
        )
        carry_exprs = {f"_carried_{name}": expr for name, expr in carried.items()}
        # Materialize to truncate lineage; otherwise the aggregates embed the current plan and each step doubles it.
        carry_values = materialize(
            slice_aggregates.select("_key", SLICE_COLUMN, *named(**carry_exprs))
        )
        combined = (
            windowed.select("*", *key)
            .join(broadcast(carry_values), ["_key", SLICE_COLUMN], "left")
            .withColumns(
                {
                    name: F.expr(
                        combine.format(within=name, carried=f"_carried_{name}")
                    )
                    for name in within
                }
            )
        )
        return replace(self, sliced=combined.drop("_key", *carry_exprs), tasks=None)

    def _partition_columns(self) -> tuple[str, ...]:
        return (*self.keys, SLICE_COLUMN) if self.has_hot_keys else self.keys

    def _partition(self) -> str:
        columns = self._partition_columns()
        return f"PARTITION BY {', '.join(columns)}" if columns else ""

    def _window(self, frame: str, direction: str = "ASC") -> str:
        order_by = ", ".join(f"{expr} {direction}" for expr in self.order)
        return f"OVER ({self._partition()} ORDER BY {order_by} ROWS BETWEEN {frame})"

    @staticmethod
    def _slices_before(direction: str = "ASC") -> str:
        return f"OVER (PARTITION BY _key ORDER BY {SLICE_COLUMN} {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _as_struct(exprs: Sequence[str]) -> str:
    """Wrap the expressions in a struct, which compares field by field with null-safe equality."""
    fields = (f"{expr} AS part_{index}" for index, expr in enumerate(exprs or ["0"]))
    return f"struct({', '.join(fields)})"


def _sample_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Sample the rows and collect candidate slice boundaries per key. A key with ``hits`` above 1 is a hot key."""
    sort_keys = df.select(*named(_key=_as_struct(keys), place=_as_struct(order_by)))
    sample = sort_keys.sample(fraction=1 / rows_per_slice, seed=1)
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _SAMPLE_LIMIT_TASKS
    ):
        sample = sample.repartition(_SAMPLE_LIMIT_TASKS)
    # Downsample an oversized sample randomly. Using a hash would keep or drop all duplicates of a row together.
    sample = sample.withColumn("draw", rand(seed=2**40)).orderBy("draw").limit(MAX_CUTS)
    key_stats = sample.groupBy("_key").agg(
        *named(
            _cuts="array_sort(collect_set(place))",
            hits="count(*)",
            last_draw="max(draw)",
        )
    )
    return key_stats.selectExpr("*", "hits - size(_cuts) AS copies")


def _estimate_row_count(key_stats: pa.Table, rows_per_slice: int) -> float:
    """Estimate the source row count. If the sample was capped, its largest ``draw`` approximates the fraction kept."""
    sample_size = pc.sum(key_stats["hits"], min_count=0).as_py()
    return (
        sample_size
        * rows_per_slice
        / (pc.max(key_stats["last_draw"]).as_py() if sample_size == MAX_CUTS else 1)
    )


def _get_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _estimate_partition_count(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count that keeps mean task size within ``TASK_ROWS_SETTING``, or None if defaults suffice.

    Adaptive query execution only coalesces a window's partitions, based on compressed size, and never splits them.
    """
    required = math.ceil(row_count / _get_task_rows(spark))
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def _repartition_by(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``columns``, or return ``df`` unchanged if there are none."""
    if not columns:
        return df
    return (
        df.repartition(num_partitions, *columns)
        if num_partitions
        else df.repartition(*columns)
    )


def _deduplicate_boundary_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    """Deduplicate the rows at slice boundaries with map-side aggregation. Other rows pass through without a shuffle."""
    boundary_keys = broadcast(boundaries.selectExpr("_key", "explode(_cuts) AS _place"))
    keyed = df.select("*", *named(_key=_as_struct(keys), _place=_as_struct(order_by)))
    boundary_rows, other_rows = (
        keyed.join(boundary_keys, ["_key", "_place"], how).select(*df.columns)
        for how in ("semi", "anti")
    )
    return other_rows.union(boundary_rows.distinct())


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Assign each hot-key row a slice index: the number of its key's boundaries at or before it, by binary search."""
    keyed = df.select("*", *named(_key=_as_struct(keys), _place=_as_struct(order_by)))
    if keys:
        keyed = keyed.join(broadcast(boundaries), "_key", "left")
    else:
        keyed = keyed.withColumn("_cuts", boundaries.select("_cuts").scalar())
    keyed = keyed.withColumn(SLICE_COLUMN, F.expr("if(_cuts IS NULL, NULL, 0)"))
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        increment = f"if(get(_cuts, {SLICE_COLUMN} + {step - 1}) <= _place, {step}, 0)"
        keyed = keyed.withColumn(SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} + {increment}"))
    return keyed.select(
        *df.columns, named_without_pushdown(**{SLICE_COLUMN: SLICE_COLUMN})
    )
