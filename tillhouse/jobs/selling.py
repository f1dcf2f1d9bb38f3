"""Jobs for cart checkout and order processing."""

from pyspark.sql import DataFrame

from tillhouse.operators import carts, orders
from tillhouse.sources.tables import Partitioning, Table

_VERDICT_PARTITIONING = Partitioning(
    "verdict", "if(accepted, 'accepted', 'refused')", has_few_values=True
)


def check_out_carts(behaviour_events: DataFrame, output_dir: str) -> DataFrame:
    """Write the line items of open carts and one order request per cart, and return the cart totals."""
    spark = behaviour_events.sparkSession
    cart_lines = (
        Table(spark, output_dir, "cart_lines")
        .replace(carts.cart_lines(behaviour_events))
        .read()
    )
    Table(spark, output_dir, "order_requests").replace(
        carts.checkout_requests(cart_lines)
    )
    return carts.cart_totals(cart_lines)


def record_abandoned_carts(behaviour_events: DataFrame, output_dir: str) -> DataFrame:
    """Write one fact row per abandonment of a non-empty cart and return the fact table."""
    return (
        Table(behaviour_events.sparkSession, output_dir, "abandoned_carts")
        .replace(carts.abandonment_facts(behaviour_events))
        .read()
    )


def process_orders(
    placed_orders: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Write accepted orders as pending and rejected orders with their error, and return each order's outcome.

    Accepted and rejected orders are written to separate partitions.
    """
    priced_df = orders.price_orders(placed_orders, products).selectExpr(
        "*", "if(accepted, 'Pending', NULL) AS status"
    )
    stored_df = (
        Table(placed_orders.sparkSession, output_dir, "orders", _VERDICT_PARTITIONING)
        .replace(priced_df)
        .read()
    )
    return stored_df.select(
        "order_id", "accepted", "error", "error_line", "line_count", "total_amount"
    )
