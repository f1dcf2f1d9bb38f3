"""DuckDB SQL reference queries for the lakehouse plans, using their default arguments."""

from tillhouse.plans.common_sql import TODAY, day, mean_to_cents, truncate_timestamp


def _build_silver_query(event_type: str, columns: str, *dedup_keys: str) -> str:
    return f"""
        SELECT {columns}, event_timestamp, event_processed_utc_time, partition_id, event_enqueued_utc_time
        FROM bronze_events WHERE event_type = '{event_type}' AND {dedup_keys[0]} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {', '.join(dedup_keys)}, event_timestamp ORDER BY event_enqueued_utc_time, event_id) = 1"""


SILVER_ORDERS = _build_silver_query(
    "OrderEvent",
    "data.order_id, data.customer_id, data.total_amount, data.status, data.item_count",
    "data.order_id",
)
SILVER_PAYMENTS = _build_silver_query(
    "PaymentEvent",
    "data.payment_id, data.order_id, data.amount, data.status, data.payment_method",
    "data.payment_id",
)
SILVER_PRODUCTS = _build_silver_query(
    "ProductEvent",
    "data.product_id, data.name AS product_name, data.category, data.price, data.event_type AS product_event_type",
    "data.product_id",
)
SILVER_INVENTORY = _build_silver_query(
    "InventoryEvent",
    """data.product_id, data.order_id, data.quantity_change, data.quantity_after,
       data.event_type AS inventory_event_type""",
    "data.product_id",
    "data.order_id",
)

# (table name, query, ID column, order ID column, measure column) for each silver table.
_SILVER_TABLE_SPECS = (
    ("orders", SILVER_ORDERS, "order_id", "order_id", "total_amount"),
    ("payments", SILVER_PAYMENTS, "payment_id", "order_id", "amount"),
    ("products", SILVER_PRODUCTS, "product_id", "NULL", "price"),
    ("inventory", SILVER_INVENTORY, "product_id", "order_id", "quantity_after"),
)

SILVER_REFRESH = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS total_rows, count(*) - count({id_col}) AS null_ids,
               count(*) - count({measure_col}) AS null_measures FROM ({query})"""
    for table_name, query, id_col, _, measure_col in _SILVER_TABLE_SPECS
)

SILVER_INCREMENTAL_LOAD = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, {id_col} AS entity_id, {order_id_col} AS order_id, event_timestamp,
               event_enqueued_utc_time, {measure_col}::DECIMAL(18, 2) AS measure FROM ({query})"""
    for table_name, query, id_col, order_id_col, measure_col in _SILVER_TABLE_SPECS
)

# The silver sales table, excluding its load timestamp.
CLEAN_SALES = """
    SELECT data.order_id, event_timestamp AS sale_timestamp, data.customer_id, data.total_amount, data.tax_amount,
           data.item_count, data.payment_method, data.region
    FROM bronze_events
    WHERE event_type = 'OrderCreated' AND data.total_amount > 0 AND data.customer_id IS NOT NULL
      AND data.order_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data.order_id ORDER BY event_processed_utc_time, event_id) = 1"""

GOLD_DAILY_ORDERS = f"""
    SELECT {truncate_timestamp('day', 'event_timestamp')} AS order_date, count(*) AS total_orders,
           sum(total_amount) AS total_revenue, {mean_to_cents('total_amount')} AS avg_order_value,
           sum(item_count)::BIGINT AS total_items, {mean_to_cents('item_count')} AS avg_items_per_order
    FROM ({SILVER_ORDERS}) GROUP BY 1"""

GOLD_ORDER_STATUS = f"""
    SELECT status, count(*) AS order_count, sum(o.total_amount) AS total_amount,
           {mean_to_cents('o.total_amount')} AS avg_amount
    FROM ({SILVER_ORDERS}) o GROUP BY 1"""

GOLD_PRODUCT_PERFORMANCE = f"""
    SELECT product_id, product_name, category, count(*) AS event_count, {mean_to_cents('price')} AS avg_price,
           min(price) AS min_price, max(price) AS max_price
    FROM ({SILVER_PRODUCTS}) GROUP BY 1, 2, 3"""

GOLD_CATEGORY_PERFORMANCE = f"""
    SELECT category, count(*) AS product_count, {mean_to_cents('price')} AS avg_price
    FROM ({SILVER_PRODUCTS}) GROUP BY 1"""

GOLD_PAYMENT_METRICS = f"""
    SELECT status, payment_method, count(*) AS payment_count, sum(amount) AS total_amount,
           {mean_to_cents('amount')} AS avg_amount
    FROM ({SILVER_PAYMENTS}) GROUP BY 1, 2"""

GOLD_DAILY_PAYMENTS = f"""
    SELECT {truncate_timestamp('day', 'event_timestamp')} AS payment_date, status, count(*) AS payment_count,
           sum(amount) AS total_amount
    FROM ({SILVER_PAYMENTS}) GROUP BY 1, 2"""

GOLD_INVENTORY_SUMMARY = f"""
    SELECT product_id, count(*) AS transaction_count, sum(quantity_change)::BIGINT AS total_quantity_change,
           {mean_to_cents('quantity_after')} AS avg_quantity_after, min(quantity_after) AS min_quantity,
           max(quantity_after) AS max_quantity
    FROM ({SILVER_INVENTORY}) GROUP BY 1"""

GOLD_CUSTOMER_METRICS = f"""
    SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS lifetime_value,
           {mean_to_cents('total_amount')} AS avg_order_value, sum(item_count)::BIGINT AS total_items_purchased
    FROM ({SILVER_ORDERS}) GROUP BY 1"""

LAKEHOUSE_REFRESH = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{table_name}' AS table_name, count(*) AS row_count FROM ({query})"
    for layer, table_name, query in (
        *(
            ("silver", table_name, query)
            for table_name, query, *_ in _SILVER_TABLE_SPECS
        ),
        ("gold", "daily_orders", GOLD_DAILY_ORDERS),
        ("gold", "order_status", GOLD_ORDER_STATUS),
        ("gold", "product_performance", GOLD_PRODUCT_PERFORMANCE),
        ("gold", "category_performance", GOLD_CATEGORY_PERFORMANCE),
        ("gold", "payment_metrics", GOLD_PAYMENT_METRICS),
        ("gold", "daily_payments", GOLD_DAILY_PAYMENTS),
        ("gold", "inventory_summary", GOLD_INVENTORY_SUMMARY),
        ("gold", "customer_metrics", GOLD_CUSTOMER_METRICS),
    )
)

# Union of the gold tables in a common schema: up to three string keys, the count and the first measure.
GOLD_DIGEST = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, keys[1] AS key_1, keys[2] AS key_2, keys[3] AS key_3, {count_col} AS row_count,
               {measure_col}::DECIMAL(38, 2) AS measure FROM (SELECT *, [{key_exprs}] AS keys FROM ({query}))"""
    for table_name, query, key_exprs, count_col, measure_col in (
        (
            "daily_orders",
            GOLD_DAILY_ORDERS,
            f"{day('order_date')}::VARCHAR",
            "total_orders",
            "total_revenue",
        ),
        ("order_status", GOLD_ORDER_STATUS, "status", "order_count", "total_amount"),
        (
            "product_performance",
            GOLD_PRODUCT_PERFORMANCE,
            "product_id, product_name, category",
            "event_count",
            "avg_price",
        ),
        (
            "category_performance",
            GOLD_CATEGORY_PERFORMANCE,
            "category",
            "product_count",
            "avg_price",
        ),
        (
            "payment_metrics",
            GOLD_PAYMENT_METRICS,
            "status, payment_method",
            "payment_count",
            "total_amount",
        ),
        (
            "daily_payments",
            GOLD_DAILY_PAYMENTS,
            f"{day('payment_date')}::VARCHAR, status",
            "payment_count",
            "total_amount",
        ),
        (
            "inventory_summary",
            GOLD_INVENTORY_SUMMARY,
            "product_id",
            "transaction_count",
            "total_quantity_change",
        ),
        (
            "customer_metrics",
            GOLD_CUSTOMER_METRICS,
            "customer_id",
            "total_orders",
            "lifetime_value",
        ),
    )
)

GOLD_INCREMENTAL_REFRESH = f"""
    SELECT *, EXISTS (
        SELECT 1 FROM bronze_events
        WHERE event_type = 'OrderEvent' AND data.order_id IS NOT NULL
          AND event_processed_utc_time >= TIMESTAMPTZ '2026-03-25 00:00:00+00'
          AND {truncate_timestamp('day', 'event_timestamp')} IS NOT DISTINCT FROM order_date) AS refreshed
    FROM ({GOLD_DAILY_ORDERS})"""

GOLD_DAILY_SALES_SUMMARY = f"""
    SELECT {day('sale_timestamp')} AS sale_date, region, payment_method, count(*) AS order_count,
           sum(total_amount) AS total_revenue, sum(tax_amount) AS total_tax,
           sum(total_amount)::DOUBLE / count(*) AS average_order_value, sum(item_count)::BIGINT AS total_items_sold
    FROM ({CLEAN_SALES}) GROUP BY 1, 2, 3"""

GOLD_CUSTOMER_SEGMENTS = f"""
    SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS lifetime_value,
           sum(total_amount)::DOUBLE / count(*) AS average_order_value,
           min(sale_timestamp) AS first_order_at, max(sale_timestamp) AS last_order_at,
           ({TODAY} - {day('first_order_at')})::INT AS days_since_first_order,
           ({TODAY} - {day('last_order_at')})::INT AS days_since_last_order,
           CASE WHEN total_orders >= 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'Loyal'
                WHEN total_orders >= 2 THEN 'Repeat' ELSE 'New' END AS customer_segment
    FROM ({CLEAN_SALES}) GROUP BY 1"""
