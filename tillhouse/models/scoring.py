"""Logistic regression training and model evaluation metrics."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.columns import named, quoted
from tillhouse.functions.money import divide_or_null
from tillhouse.operators.timelines import Timelines


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> str:
    """Fit a logistic regression on feature expressions and return a SQL expression for the predicted probability.

    Fall back to the Laplace-smoothed positive rate if the examples do not contain both classes.
    """
    example_count, positive_count = examples.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    if positive_count in (0, example_count):
        return f"{(positive_count + 1) / (example_count + 2)}D"
    vector = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    training = examples.select(
        vector.alias("features"), *named(label=f"double({label})")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5).fit(training)
    # Round the weights for reproducibility: their low-order bits depend on task completion order.
    terms = (
        f"{weight:.6f}D * double({feature})"
        for weight, feature in zip(model.coefficients, features)
    )
    return f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))"


def area_under_roc(
    predictions: DataFrame, label: str, model: str, baseline: str
) -> DataFrame:
    """Return one row with the exact ROC AUC of the model and baseline scores. Ties count as half."""
    scores = predictions.selectExpr(
        f"stack(2, true, double({model}), false, double({baseline})) AS (is_model, score)",
        f"{label} AS label",
    )
    label_counts = scores.groupBy("is_model", "score").agg(
        *named(hits="count_if(label)", misses="count_if(NOT label)")
    )
    ranked = (
        Timelines.of(label_counts, ["is_model"], ["score"])
        .running_sums(misses_so_far="misses")
        .rows
    )

    def auc_expr(condition: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        pair_count = f"double(sum(hits) {filter_clause}) * sum(misses) {filter_clause}"
        return divide_or_null(
            f"sum(hits * (misses_so_far - misses / 2)) {filter_clause}", pair_count
        )

    return ranked.agg(
        *named(
            metric="'area_under_roc'",
            model=auc_expr("is_model"),
            baseline=auc_expr("NOT is_model"),
        )
    )


def compute_forecast_error(
    predictions: DataFrame, metric: str, actual: str, model: str, baseline: str
) -> DataFrame:
    """Return one row with the total ``squared_error`` or the ``mean_absolute_error`` of the model and baseline."""
    agg_template = {
        "squared_error": "sum(pow({}, 2))",
        "mean_absolute_error": "avg(abs({}))",
    }[metric]
    return predictions.agg(
        *named(
            metric=quoted(metric),
            model=agg_template.format(f"double({actual}) - {model}"),
            baseline=agg_template.format(f"double({actual}) - {baseline}"),
        )
    )
