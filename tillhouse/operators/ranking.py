"""Top-N queries and pagination. ``order_by`` is the body of an ``ORDER BY`` clause and should leave no ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.columns import named
from tillhouse.operators.timelines import Timelines
from tillhouse.sources.scratch import materialize

MAX_PAGE_SIZE = 100

# Below this rank Spark limits each partition's rows before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``rank_column``.

    Only each input partition's top rows per key reach the final ranking, so hot keys do not cause skew.
    """
    if limit < 0:
        raise ValueError("a top list cannot have a negative length")
    if limit >= _WINDOW_GROUP_LIMIT_THRESHOLD and keys:
        with_partition_id = df.selectExpr("*", "spark_partition_id() AS _task")
        df = _limit_per_key(
            with_partition_id, [*keys, "_task"], order_by, limit, rank_column
        ).drop("_task", rank_column)
    elif limit >= _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = df.sparkSession.sql(
            f"SELECT * FROM {{rows}} ORDER BY {order_by} LIMIT {limit}", rows=df
        )
    return _limit_per_key(df, keys, order_by, limit, rank_column)


def top_n(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``position`` as the first column."""
    return top_n_per_key(df, [], order_by, limit).select("position", *df.columns)


def latest_rows(
    df: DataFrame, timestamp_column: str, tiebreaker: str, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` most recent rows. Null timestamps sort last."""
    return top_n(df, f"{timestamp_column} DESC NULLS LAST, {tiebreaker}", limit)


def paginate(
    df: DataFrame, sort_exprs: Sequence[str], page: int = 1, page_size: int = 10
) -> DataFrame:
    """Return one page of rows in ascending ``sort_exprs`` order, with ``position`` and pagination metadata.

    Early pages use a top-N query and a count, without materializing the input. Deep pages number the rows in parallel,
    so no single task has to sort all preceding rows.
    """
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"the page size must be from 1 to {MAX_PAGE_SIZE}")
    return assign_pages(df, sort_exprs, page_size, page).drop("page")


def assign_pages(
    df: DataFrame, sort_exprs: Sequence[str], page_size: int, page: int | None = None
) -> DataFrame:
    """Add ``position``, ``page`` and pagination metadata to each row, filtering to ``page`` if it is given."""
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("pages count from 1 and hold at least one row")
    if page and page * page_size < _WINDOW_GROUP_LIMIT_THRESHOLD:
        numbered = top_n(df, ", ".join(sort_exprs), page * page_size)
    else:
        df = materialize(df)
        numbered = Timelines.of(df, [], sort_exprs).numbered("position").rows
    page_columns = named(
        position="bigint(position)", page=f"(position - 1) DIV {page_size} + 1"
    )
    paged = numbered.select(*page_columns, *df.columns)
    total_pages = f"(total_count + {page_size - 1}) DIV {page_size}"
    return (
        paged.where(f"page = {page or 'page'}")
        .withColumn("total_count", row_count(df))
        .select(
            "*",
            *named(
                total_pages=total_pages,
                has_previous="page > 1",
                has_next=f"page < {total_pages}",
            ),
        )
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in another DataFrame."""
    return df.agg(expr("count(*)")).scalar()


def _limit_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    numbered = df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS {rank_column}",
    )
    return numbered.where(f"{rank_column} <= {limit}")
