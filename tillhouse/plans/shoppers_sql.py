"""DuckDB reference queries for the shopper plans with their default arguments."""

from tillhouse.plans.common_sql import (
    NOW,
    ORDERS,
    SOLD_LINES,
    is_blank,
    day,
    is_guid,
    month,
    truncate_timestamp,
)

_EVENTS = "(SELECT DISTINCT * FROM behaviour_events)"
_VIEWS = f"(SELECT * FROM {_EVENTS} WHERE event_type = 'View')"
_FUNNEL_STAGE_EVENTS = f"""(
    SELECT 'View' AS stage, 1 AS stage_order, event_time FROM {_VIEWS}
    UNION ALL SELECT 'AddToCart', 2, event_time FROM {_EVENTS} WHERE event_type = 'AddToCart'
    UNION ALL SELECT 'Purchase', 3, created_at FROM {ORDERS})"""
_IN_LAST_HOUR = f"event_time > {NOW} - INTERVAL 1 HOUR AND event_time <= {NOW}"
_WINDOW_END = "to_timestamp(((epoch_us(event_time) + 899999999) // 900000000 + unnest([0, 1, 2, 3])) * 900)"
_MOST_VIEWED_ORDER_BY = (
    "view_count DESC, product_id NULLS LAST, product_name NULLS LAST"
)

# Captured views with their original session ID; missing IDs are flagged rather than generated.
VIEWS_WITH_DEFAULTS = f"""
    SELECT event_id, 'ProductView' AS event_type, event_time AS viewed_at, customer_id, product_id, session_id,
           session_id IS NULL AS session_generated, coalesce(product_name, 'Unknown') AS product_name,
           coalesce(category, 'Uncategorized') AS category, coalesce(source, 'Direct') AS source
    FROM {_VIEWS}"""

PRODUCT_CONVERSION = f"""
    SELECT product_id, count(*) FILTER (event_type = 'View') AS view_count,
           count(*) FILTER (event_type = 'AddToCart') AS add_to_cart_count,
           count(*) FILTER (event_type = 'Purchase') AS purchase_count,
           coalesce(sum(price::DECIMAL(38, 2) * quantity) FILTER (event_type = 'Purchase'), 0) AS revenue,
           coalesce(purchase_count / nullif(view_count, 0) * 100, 0) AS conversion_rate
    FROM {_EVENTS} WHERE product_id IS NOT NULL AND event_type IN ('View', 'AddToCart', 'Purchase') GROUP BY 1"""

# Exact distinct counts, used as the baseline for the approximate active customer counts.
EXACT_ACTIVE_CUSTOMERS = f"""
    WITH visits AS (SELECT DISTINCT {day('event_time')} AS visited, customer_id FROM behaviour_events)
    SELECT activity_date, count(DISTINCT customer_id) FILTER (visited = activity_date) AS daily_active,
           count(DISTINCT customer_id) FILTER (visited > activity_date - 7) AS weekly_active,
           count(DISTINCT customer_id) AS monthly_active
    FROM (SELECT DISTINCT visited AS activity_date FROM visits)
    JOIN visits ON visited BETWEEN activity_date - 29 AND activity_date GROUP BY 1"""

REVENUE_ATTRIBUTION = f"""
    SELECT {month('created_at')} AS month_start, channel, count(*) AS order_count, sum(total_amount) AS revenue
    FROM (SELECT created_at, total_amount,
                 CASE WHEN event_id IS NULL THEN 'Unattributed' ELSE coalesce(source, 'Direct') END AS channel
          FROM {ORDERS} o LEFT JOIN {_VIEWS} v
            ON v.customer_id = o.customer_id AND event_time BETWEEN created_at - INTERVAL 168 HOUR AND created_at
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) = 1)
    GROUP BY 1, 2"""

CONVERSION_FUNNEL = f"""
    SELECT stage, stage_order, count(*) AS event_count FROM {_FUNNEL_STAGE_EVENTS} WHERE {_IN_LAST_HOUR} GROUP BY 1, 2"""

CONVERSION_FUNNEL_STREAM = f"""
    SELECT window_end, stage, stage_order, count(*) AS event_count
    FROM (SELECT *, {_WINDOW_END} AS window_end FROM {_FUNNEL_STAGE_EVENTS}) GROUP BY 1, 2, 3"""

TOP_VIEWED_PRODUCTS = f"""
    SELECT (row_number() OVER (ORDER BY {_MOST_VIEWED_ORDER_BY}))::INT AS position, *
    FROM (SELECT product_id, product_name, count(*) AS view_count FROM {_VIEWS} WHERE {_IN_LAST_HOUR} GROUP BY 1, 2)
    QUALIFY position <= 10"""

TOP_VIEWED_PRODUCTS_STREAM = f"""
    SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY {_MOST_VIEWED_ORDER_BY}))::INT AS position,
           product_id, product_name, view_count
    FROM (SELECT window_end, product_id, product_name, count(*) AS view_count
          FROM (SELECT *, {_WINDOW_END} AS window_end FROM {_VIEWS}) GROUP BY 1, 2, 3)
    QUALIFY position <= 10"""

_SALES_PER_MINUTE_BASE = f"""
    SELECT {truncate_timestamp('minute', 'event_timestamp')} AS minute_start, sum(data.total_amount) AS revenue,
           count(*) AS order_count, revenue::DOUBLE / count(data.total_amount) AS avg_order_value
    FROM bronze_events WHERE event_type = 'OrderCreated'"""

SALES_PER_MINUTE_STREAM = (
    f"{_SALES_PER_MINUTE_BASE} AND event_timestamp IS NOT NULL GROUP BY 1"
)

RECENT_SALES_PER_MINUTE = f"""
    {_SALES_PER_MINUTE_BASE} AND event_timestamp > {NOW} - INTERVAL 15 MINUTE AND event_timestamp <= {NOW} GROUP BY 1"""

# Replays each cart line's events in order using a recursive CTE.
CART_SNAPSHOT = f"""
    WITH RECURSIVE steps AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id, product_id ORDER BY event_time, event_id) AS turn
        FROM (SELECT * FROM {_EVENTS}
              QUALIFY count(*) FILTER (event_type IN ('ClearCart', 'Purchase'))
                      OVER (PARTITION BY customer_id ORDER BY event_time DESC, event_id DESC) = 0)
        WHERE NOT {is_blank('product_id')} AND (event_type = 'RemoveItem' OR event_type = 'SetQuantity' AND quantity > 0
              OR event_type = 'AddToCart' AND NOT {is_blank('product_name')} AND price > 0 AND quantity > 0)),
    lines(customer_id, product_id, product_name, price, quantity, turn) AS (
        SELECT DISTINCT customer_id, product_id, NULL::VARCHAR, NULL::DECIMAL(18, 2), NULL::BIGINT, 0::BIGINT FROM steps
        UNION ALL
        SELECT l.customer_id, l.product_id, if(l.quantity IS NULL, s.product_name, l.product_name),
               if(l.quantity IS NULL, s.price, l.price),
               CASE WHEN event_type = 'AddToCart' THEN coalesce(l.quantity, 0) + s.quantity
                    WHEN event_type = 'SetQuantity' AND l.quantity IS NOT NULL THEN s.quantity END,
               s.turn
        FROM lines l JOIN steps s ON s.customer_id = l.customer_id AND s.product_id = l.product_id
                                 AND s.turn = l.turn + 1)
    SELECT * EXCLUDE (turn) FROM lines
    QUALIFY turn = max(turn) OVER (PARTITION BY customer_id, product_id) AND quantity IS NOT NULL"""

CART_CHECKOUT = f"""
    SELECT customer_id, count(*) AS line_count, sum(quantity)::BIGINT AS total_units, sum(amount) AS subtotal,
           round(subtotal * 0.08, 2)::DECIMAL(38, 2) AS tax, subtotal + tax AS total_with_tax,
           count(*) FILTER ({is_guid('product_id')}) AS request_lines,
           coalesce(sum(amount) FILTER ({is_guid('product_id')}), 0) AS request_amount
    FROM (SELECT *, price::DECIMAL(38, 2) * quantity AS amount FROM ({CART_SNAPSHOT})) GROUP BY 1"""

ABANDONED_CARTS = f"""
    SELECT DISTINCT customer_id, product_id, event_time AS added_at,
           epoch_us({NOW}) // 60000000 - epoch_us(event_time) // 60000000 AS minutes_since_abandonment
    FROM behaviour_events e
    WHERE event_type = 'AddToCart' AND event_time > {NOW} - INTERVAL 30 MINUTE AND NOT EXISTS (
        SELECT 1 FROM placed_orders WHERE customer_id = e.customer_id AND created_at > {NOW} - INTERVAL 30 MINUTE)"""

ABANDONED_CART_ALERTS_STREAM = f"""
    SELECT event_id, customer_id, product_id, event_time AS added_at, event_time + INTERVAL 30 MINUTE AS deadline
    FROM {_EVENTS} e
    WHERE event_type = 'AddToCart' AND NOT EXISTS (
        SELECT 1 FROM placed_orders
        WHERE customer_id = e.customer_id AND created_at BETWEEN event_time AND event_time + INTERVAL 30 MINUTE)"""

RUNNING_METRICS_STREAM = f"""
    SELECT 'day' AS dimension, {day('created_at')}::VARCHAR AS dimension_value, count(*) AS order_count,
           sum(total_amount) AS revenue
    FROM {ORDERS} GROUP BY 2
    UNION ALL
    SELECT 'customer', customer_id, count(*), sum(total_amount) FROM {ORDERS} WHERE customer_id IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'product', product_id, count(DISTINCT order_id), sum(unit_price::DECIMAL(38, 2) * quantity)
    FROM {SOLD_LINES} WHERE unit_price IS NOT NULL GROUP BY 2"""

SHOPPING_VISITS = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY customer_id ORDER BY turn) AS visit
        FROM (SELECT *, row_number() OVER in_turn AS turn,
                     epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_turn AS pause
              FROM {_EVENTS} WINDOW in_turn AS (PARTITION BY customer_id ORDER BY event_time, event_id))),
    visits AS (
        SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
               first(coalesce(source, 'Direct') ORDER BY turn) FILTER (event_type = 'View') AS channel,
               string_agg(event_type[1], '' ORDER BY turn)
                   FILTER (event_type IN ('View', 'AddToCart', 'Purchase')) AS steps,
               coalesce(sum(price::DECIMAL(28, 2) * quantity) FILTER (event_type = 'Purchase'), 0) AS revenue
        FROM numbered GROUP BY customer_id, visit)
    SELECT * EXCLUDE (steps, revenue),
           CASE WHEN steps LIKE '%V%A%P%' THEN 3 WHEN steps LIKE '%V%A%' THEN 2 WHEN steps LIKE '%V%' THEN 1 ELSE 0 END
               AS stage_reached,
           revenue
    FROM visits"""

ABANDONED_CART_FACTS = f"""
    WITH events AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time, event_id) AS turn FROM {_EVENTS}),
    earlier AS (
        SELECT a.event_id, customer_id, a.session_id, a.event_time AS abandoned_at, e.turn, e.event_type, e.product_id,
               e.product_name, e.price, e.quantity,
               e.event_type = 'AddToCart' AND NOT {is_blank('e.product_id')} AND NOT {is_blank('e.product_name')}
                   AND e.price > 0 AND e.quantity > 0 AS adds,
               count(*) FILTER (e.event_type = 'SetQuantity' AND e.quantity > 0) OVER line_back AS sets_since
        FROM events a JOIN events e USING (customer_id) WHERE a.event_type = 'Abandon' AND e.turn < a.turn
        WINDOW line_back AS (PARTITION BY a.event_id, e.product_id ORDER BY e.turn DESC)
        QUALIFY NOT bool_or(e.event_type = 'RemoveItem') OVER line_back AND NOT bool_or(
            e.event_type IN ('ClearCart', 'Purchase')) OVER (PARTITION BY a.event_id ORDER BY e.turn DESC)),
    lines AS (
        SELECT event_id, customer_id, session_id, abandoned_at, product_id,
               first(product_name ORDER BY turn) FILTER (adds) AS product_name,
               first(price ORDER BY turn) FILTER (adds) AS price,
               (sum(if(adds AND sets_since = 0, quantity, 0)) + if(bool_or(adds AND sets_since > 0),
                    arg_max(quantity, turn) FILTER (sets_since > 0), 0))::BIGINT AS quantity
        FROM earlier GROUP BY 1, 2, 3, 4, 5 HAVING bool_or(adds))
    SELECT *, sum(price::DECIMAL(28, 2) * quantity) OVER (PARTITION BY event_id) AS total_value FROM lines"""
