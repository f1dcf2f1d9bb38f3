"""Customer segmentation by k-means clustering on recency, frequency and monetary (RFM) features."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators.customer_value import compute_rfm_metrics
from tillhouse.operators.orders import deduplicate_orders
from tillhouse.sources.scratch import materialize

_FEATURES = ("double(recency_days)", "ln(frequency)", "ln(monetary)")


def customer_clusters(
    placed_orders: DataFrame, today: date, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each customer a k-means ``segment`` from standardised features, numbered by ascending spend."""
    eligible_orders = placed_orders.where(
        "customer_id IS NOT NULL AND total_amount > 0"
    )
    orders = deduplicate_orders(
        eligible_orders, "customer_id", "created_at", "total_amount"
    )
    customers = materialize(compute_rfm_metrics(orders, "created_at", today))
    customer_count, *stats = customers.selectExpr(
        "count(*)",
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES),
    ).first()
    if customer_count < 2:
        return customers.withColumn("segment", lit(0))
    z_scores = [
        f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(_FEATURES, stats)
    ]
    training = customers.select(
        array_to_vector(expr(f"array({', '.join(z_scores)})")).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3).fit(training)
    distances = (
        " + ".join(
            f"pow({z_score} - {float(coordinate)}D, 2)"
            for z_score, coordinate in zip(z_scores, centroid)
        )
        for centroid in sorted(
            model.clusterCenters(), key=lambda centroid: centroid[-1]
        )
    )
    candidates = (
        f"struct({distance} AS distance, {segment} AS segment)"
        for segment, distance in enumerate(distances)
    )
    return customers.withColumn(
        "segment", expr(f"array_min(array({', '.join(candidates)})).segment")
    )
