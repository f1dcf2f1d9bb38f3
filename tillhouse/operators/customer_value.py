"""Customer value distributions. Cutoffs and quintiles are exact, without sorting all customers in a single task."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.functions.money import cast_to_money_total, divide_or_null, total
from tillhouse.functions.times import days_since
from tillhouse.operators.ranking import row_count
from tillhouse.operators.timelines import Timelines
from tillhouse.sources.scratch import materialize

# Maps each score column to its metric expression, signed so that higher is better.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}
_SCORES_ABOVE_MIN = (2, 3, 4, 5)


def ltv_histogram(
    customer_metrics: DataFrame, bin_width: Decimal | int = 100
) -> DataFrame:
    """Count customers per lifetime value bin, omitting empty bins."""
    if bin_width <= 0:
        raise ValueError("the bin width must be positive")
    bin_start = cast_to_money_total(
        f"lifetime_value - pmod(lifetime_value, {cast_to_money_total(str(bin_width))})"
    )
    bins = (
        customer_metrics.where("lifetime_value IS NOT NULL")
        .groupBy(*named(bin_start=bin_start))
        .count()
    )
    return bins.select(
        "bin_start",
        *named(
            bin_end=cast_to_money_total(f"bin_start + {bin_width}"),
            customer_count="count",
        ),
    )


def top_decile_value(customer_metrics: DataFrame) -> DataFrame:
    """Return a one-row lifetime value summary for the top 10% of customers, including ties at the cutoff."""
    value_counts = materialize(
        customer_metrics.groupBy(*named(value="coalesce(lifetime_value, 0)")).agg(
            *named(customers="count(*)", held="sum(coalesce(lifetime_value, 0))")
        )
    )
    cumulative_counts = (
        Timelines.of(value_counts, [], ["-value"])
        .running_sums(at_or_above="customers")
        .rows
    )
    top_decile_filter = "FILTER (WHERE 10 * (at_or_above - customers) < everyone)"
    return cumulative_counts.withColumn(
        "everyone", value_counts.selectExpr("sum(customers)").scalar()
    ).agg(
        *named(
            total_customers="coalesce(sum(customers), 0)",
            cut_value=cast_to_money_total(f"min(value) {top_decile_filter}"),
            top_customers=f"coalesce(sum(customers) {top_decile_filter}, 0)",
            top_value=cast_to_money_total(f"sum(held) {top_decile_filter}"),
            top_share=divide_or_null(f"sum(held) {top_decile_filter}", "sum(held)"),
        )
    )


def compute_rfm_metrics(orders: DataFrame, time_column: str, today: date) -> DataFrame:
    """Compute each customer's days since last order, order count and total spend."""
    return orders.groupBy("customer_id").agg(
        *named(
            recency_days=days_since(f"max({time_column})", today),
            frequency="count(*)",
            monetary=total("total_amount"),
        )
    )


def rfm_scores(sales: DataFrame, today: date) -> DataFrame:
    """Score each customer from 1 to 5 by recency, frequency and monetary quintile. Ties get the same score.

    A cumulative count over the distinct values gives the minimum value for each score, so scoring a customer only
    requires comparing against twelve thresholds.
    """
    rfm_metrics = materialize(compute_rfm_metrics(sales, "sale_timestamp", today))
    score_exprs = {
        score_column: "1"
        + "".join(
            f" + if({metric} >= lowest.{score_column}_{score}, 1, 0)"
            for score in _SCORES_ABOVE_MIN
        )
        for score_column, metric in _RFM_METRICS.items()
    }
    with_thresholds = rfm_metrics.withColumn(
        "lowest",
        _compute_score_thresholds(rfm_metrics).selectExpr("struct(*)").scalar(),
    )
    return with_thresholds.select(*rfm_metrics.columns, *named(**score_exprs))


def _compute_score_thresholds(rfm_metrics: DataFrame) -> DataFrame:
    """Return one row with the minimum metric value per score, e.g. ``f_score_3``; null if no customer reaches it."""
    stack_args = ", ".join(
        f"'{score_column}', {cast_to_money_total(metric)}"
        for score_column, metric in _RFM_METRICS.items()
    )
    grouped_values = rfm_metrics.selectExpr(
        f"stack({len(_RFM_METRICS)}, {stack_args}) AS (score, merit)"
    ).groupBy("score", "merit")
    cumulative_counts = (
        Timelines.of(grouped_values.count(), ["score"], ["merit"])
        .running_sums(at_or_below="count")
        .rows
    )
    scored = cumulative_counts.withColumn(
        "everyone", row_count(rfm_metrics)
    ).selectExpr(
        "score", "merit", "1 + 5 * (at_or_below - count) DIV everyone AS points"
    )
    return scored.agg(
        *named(
            **{
                f"{score_column}_{score}": f"min(merit) FILTER (WHERE score = '{score_column}' AND points >= {score})"
                for score_column in _RFM_METRICS
                for score in _SCORES_ABOVE_MIN
            }
        )
    )
