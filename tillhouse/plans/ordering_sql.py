"""DuckDB SQL reference queries for the order and payment plans, using their default arguments.

Unlike the operators, these queries replay state transitions one event at a time.
"""

from tillhouse.plans.common_sql import (
    LINES,
    ORDERS,
    SOLD_LINES,
    ZERO_GUID,
    is_blank,
    day,
    page,
    seconds_between,
)

_ORDER_EVENTS = "(SELECT DISTINCT * FROM order_events)"
_PAYMENT_EVENTS = "(SELECT DISTINCT * FROM payment_events)"

PRICE_ORDERS = f"""
    WITH lines AS (
        SELECT order_id, line_number, price::DECIMAL(38, 2) * quantity AS amount,
               CASE WHEN {is_blank('product_id')} THEN 'product_id' WHEN coalesce(quantity, 0) <= 0 THEN 'quantity'
                    WHEN name IS NULL THEN 'not_found' WHEN NOT is_active THEN 'inactive' END AS fault
        FROM {LINES} LEFT JOIN products USING (product_id)),
    faults AS (
        SELECT order_id, NULL AS line_number,
               CASE WHEN {is_blank('customer_id')} THEN 'customer_id' WHEN {is_blank('customer_email')} THEN 'customer_email'
                    WHEN {is_blank('customer_name')} THEN 'customer_name'
                    WHEN coalesce(len(items), 0) = 0 THEN 'no_items' END AS fault
        FROM {ORDERS}
        UNION ALL SELECT order_id, line_number, fault FROM lines)
    SELECT order_id, fault IS NULL AS accepted, fault AS error, line_number AS error_line,
           if(accepted, len(items)::INT, NULL) AS line_count, if(accepted, amount, NULL) AS total_amount
    FROM {ORDERS}
    LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM faults WHERE fault IS NOT NULL ORDER BY line_number NULLS FIRST)
    USING (order_id)
    LEFT JOIN (SELECT order_id, sum(amount) AS amount FROM lines GROUP BY 1) USING (order_id)"""

ORDER_STATES = f"""
    WITH RECURSIVE steps AS (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY occurred_at, event_id) AS turn
        FROM {_ORDER_EVENTS}),
    states(order_id, status, updated_at, cancellation_reason, turn) AS (
        SELECT DISTINCT order_id, 'Pending', NULL::TIMESTAMPTZ, NULL::VARCHAR, 0::BIGINT FROM placed_orders
        UNION ALL
        SELECT order_id, coalesce(next_status, status), if(next_status IS NULL, updated_at, occurred_at),
               if(next_status IS NOT NULL AND event_type = 'ReservationFailed', reason, cancellation_reason), turn
        FROM (SELECT steps.*, status, updated_at, cancellation_reason, CASE
                  WHEN event_type = 'PaymentProcessed' AND status = 'Pending' THEN 'Confirmed'
                  WHEN event_type = 'ReservationFailed' AND status IN ('Pending', 'Confirmed') THEN 'Cancelled'
                  WHEN event_type = 'StatusChanged' AND new_status IN (
                      'Pending', 'Confirmed', 'Processing', 'Shipped', 'Delivered', 'Cancelled', 'Refunded'
                  ) THEN new_status END AS next_status
              FROM states JOIN steps ON steps.order_id = states.order_id AND steps.turn = states.turn + 1))
    SELECT * EXCLUDE (turn) FROM states QUALIFY turn = max(turn) OVER (PARTITION BY order_id)"""

ORDER_TOTALS_AFTER_EDITS = f"""
    WITH edits AS (
        SELECT *, row_number() OVER (ORDER BY occurred_at NULLS FIRST, event_id) AS turn
        FROM (SELECT order_id, product_id, unit_price, quantity, event_type, occurred_at, event_id FROM {_ORDER_EVENTS}
              UNION ALL
              SELECT order_id, product_id, unit_price, quantity, 'ItemAdded', NULL, line_number FROM {LINES})),
    lines AS (
        SELECT order_id, product_id, arg_min(unit_price, turn) AS unit_price, sum(quantity)::BIGINT AS quantity
        FROM edits e
        WHERE event_type = 'ItemAdded' AND product_id IS NOT NULL AND quantity > 0 AND unit_price >= 0
          AND NOT EXISTS (SELECT 1 FROM edits WHERE event_type = 'ItemRemoved' AND order_id = e.order_id
                                                AND product_id = e.product_id AND turn > e.turn)
        GROUP BY 1, 2)
    SELECT order_id, count(product_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_units,
           coalesce(sum(unit_price::DECIMAL(38, 2) * quantity), 0) AS items_total,
           total_amount - items_total AS difference
    FROM {ORDERS} LEFT JOIN lines USING (order_id) GROUP BY order_id, total_amount"""

DAILY_ORDER_OUTCOMES = f"""
    SELECT {day('created_at')} AS order_date, count(*) AS total_orders,
           count(*) FILTER (status = 'Delivered') AS completed_orders,
           count(*) FILTER (status = 'Cancelled') AS cancelled_orders,
           count(*) FILTER (status = 'Pending' AND was_declined) AS failed_orders,
           coalesce(sum(total_amount) FILTER (status = 'Delivered'), 0) AS total_revenue,
           total_revenue::DOUBLE / nullif(completed_orders, 0) AS average_order_value
    FROM (SELECT *, order_id IN (SELECT order_id FROM order_events WHERE event_type = 'PaymentFailed') AS was_declined
          FROM {ORDERS} JOIN ({ORDER_STATES}) USING (order_id))
    GROUP BY 1"""

SEARCH_ORDERS = page(
    f"""SELECT order_id, customer_id, created_at, total_amount FROM {ORDERS} JOIN ({ORDER_STATES}) USING (order_id)
        WHERE status = 'Delivered'
          AND created_at BETWEEN TIMESTAMPTZ '2025-11-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-01 00:00:00+00'""",
    "created_at DESC, order_id",
    2,
)

CUSTOMER_ORDER_HISTORY = f"""
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id) AS position,
           order_id, created_at, total_amount
    FROM {ORDERS} WHERE customer_id IS NOT NULL"""

PRODUCT_PERIOD_SALES = f"""
    SELECT *, rank() OVER (PARTITION BY grain, period_start ORDER BY total_quantity DESC) AS sales_rank
    FROM (SELECT grain, date_trunc(grain, {day('created_at')})::DATE AS period_start, product_id,
                 count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
                 sum(quantity)::BIGINT AS total_quantity,
                 sum(coalesce(unit_price, 0)::DECIMAL(38, 2) * quantity) AS total_revenue
          FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM {SOLD_LINES}) GROUP BY 1, 2, 3)"""

BEST_SELLERS = f"""
    SELECT (row_number() OVER (ORDER BY sales_rank, product_id))::INT AS position,
           * EXCLUDE (grain, period_start, sales_rank)
    FROM ({PRODUCT_PERIOD_SALES}) WHERE grain = 'month' AND period_start = DATE '2026-03-01'
    QUALIFY position <= 10"""

BOUGHT_TOGETHER = f"""
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS support
        FROM (SELECT DISTINCT order_id, product_id FROM {SOLD_LINES})),
    pairs AS (
        SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together,
               count(*) / a.support AS confidence, b.support AS other_support
        FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id != b.product_id
        GROUP BY a.product_id, b.product_id, a.support, b.support HAVING count(*) >= 2)
    SELECT product_id,
           (row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id))::INT
               AS position,
           other_product_id, orders_together, confidence,
           confidence / (other_support / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
    FROM pairs QUALIFY position <= 5"""

NOTIFICATION_DELIVERY = f"""
    SELECT email_type, count(*) FILTER (event_type = 'EmailSent') AS sent, count(*) - sent AS failed,
           sent / count(*) AS success_rate,
           avg({seconds_between('queued_at', 'occurred_at')}) FILTER (event_type = 'EmailSent') AS mean_send_seconds
    FROM {_ORDER_EVENTS} WHERE event_type IN ('EmailSent', 'EmailFailed') GROUP BY 1"""

PAYMENT_CHARGES = f"""
    SELECT order_id, customer_id AS user_id, total_amount AS amount, 'USD' AS currency,
           (total_amount::DECIMAL(38, 2) * 100)::BIGINT AS amount_minor
    FROM {ORDERS}
    WHERE total_amount >= 0 AND NOT {is_blank('order_id')} AND NOT {is_blank('customer_id')}
      AND {ZERO_GUID} NOT IN (order_id, customer_id)"""

# Each payment event with its old and new status; new_status is NULL for an invalid transition.
_PAYMENT_TRANSITIONS = f"""(
    WITH RECURSIVE steps AS (
        SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY occurred_at, event_id) AS turn
        FROM {_PAYMENT_EVENTS}),
    states(payment_id, turn, old_status, new_status) AS (
        SELECT DISTINCT payment_id, 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR FROM steps
        UNION ALL
        SELECT steps.payment_id, steps.turn, status, CASE
            WHEN action = 'Create' AND status IS NULL THEN 'Pending'
            WHEN action = 'Process' AND status = 'Pending' AND NOT {is_blank('gateway_id')} THEN 'Processing'
            WHEN action = 'Complete' AND status = 'Processing' THEN 'Completed'
            WHEN action = 'Fail' AND status NOT IN ('Completed', 'Refunded') AND NOT {is_blank('reason')} THEN 'Failed'
            WHEN action = 'Cancel' AND status IN ('Pending', 'Processing') THEN 'Cancelled'
            WHEN action = 'Refund' AND status = 'Completed' AND NOT {is_blank('reason')} THEN 'Refunded' END
        FROM (SELECT payment_id, turn, coalesce(new_status, old_status) AS status FROM states) s
        JOIN steps ON steps.payment_id = s.payment_id AND steps.turn = s.turn + 1)
    SELECT * FROM steps JOIN states USING (payment_id, turn))"""

_PAYMENTS = f"""(
    WITH replayed AS {_PAYMENT_TRANSITIONS}
    SELECT payment_id, c.order_id, c.user_id, c.amount, c.currency,
           arg_max(s.new_status, s.turn) FILTER (s.new_status IS NOT NULL) AS status, c.occurred_at AS created_at,
           max(s.occurred_at) FILTER (s.new_status = 'Completed') AS completed_at,
           arg_max(s.reason, s.turn) FILTER (s.new_status = 'Failed') AS failure_reason,
           count(*) FILTER (s.new_status IS NULL) AS refused_steps
    FROM replayed c JOIN replayed s USING (payment_id) WHERE c.new_status = 'Pending' GROUP BY ALL)"""

PAYMENT_STATES = f"SELECT * EXCLUDE (user_id) FROM {_PAYMENTS}"

CUSTOMER_PAYMENT_HISTORY = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, payment_id) AS position,
           payment_id, created_at, amount, currency, status
    FROM {_PAYMENTS}"""

REFUND_DECISIONS = f"""
    SELECT event_id, payment_id,
           CASE WHEN old_status IS NULL THEN 'not_found' WHEN processings = 0 THEN 'no_gateway_id'
                WHEN old_status != 'Completed' THEN 'not_completed' WHEN {is_blank('reason')} THEN 'no_reason'
                ELSE 'refunded' END AS decision,
           if(decision = 'refunded', charged, NULL) AS refund_amount,
           if(decision = 'refunded', charged_in, NULL) AS currency,
           CASE WHEN decision != 'refunded' THEN NULL WHEN regexp_matches(reason, '(?i)duplicate') THEN 'duplicate'
                WHEN regexp_matches(reason, '(?i)fraud') THEN 'fraudulent' ELSE 'requested_by_customer' END
               AS reason_class
    FROM (SELECT *, count(*) FILTER (new_status = 'Processing') OVER so_far AS processings,
                 max(amount) FILTER (new_status = 'Pending') OVER so_far AS charged,
                 max(currency) FILTER (new_status = 'Pending') OVER so_far AS charged_in
          FROM {_PAYMENT_TRANSITIONS} WINDOW so_far AS (PARTITION BY payment_id ORDER BY turn))
    WHERE action = 'Refund'"""

PAYMENT_HEALTH = f"""
    SELECT status, failure_reason, payment_count, payment_count / sum(payment_count) OVER () AS share,
           mean_processing_seconds, sum(succeeded) OVER () / sum(payment_count) OVER () AS success_rate,
           sum(refunded) OVER () / nullif(sum(succeeded) OVER (), 0) AS refund_rate
    FROM (SELECT status, failure_reason, count(*) AS payment_count,
                 avg({seconds_between('created_at', 'completed_at')}) AS mean_processing_seconds,
                 count(*) FILTER (status IN ('Completed', 'Refunded')) AS succeeded,
                 count(*) FILTER (status = 'Refunded') AS refunded
          FROM {_PAYMENTS} GROUP BY 1, 2)"""

PAYMENT_VELOCITY_CHECKS = f"""
    SELECT event_id, payment_id, user_id, occurred_at,
           count(*) FILTER (action = 'Create') OVER last_hour AS attempts_last_hour,
           count(*) FILTER (action = 'Fail') OVER last_hour AS failures_last_hour
    FROM {_PAYMENT_EVENTS}
    WINDOW last_hour AS (PARTITION BY user_id ORDER BY epoch_us(occurred_at) RANGE 3599999999 PRECEDING)
    QUALIFY action = 'Create' AND attempts_last_hour >= 4"""
