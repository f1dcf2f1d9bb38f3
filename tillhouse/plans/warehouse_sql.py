"""DuckDB reference queries for the inventory and catalog plans with their default arguments."""

from tillhouse.plans.common_sql import (
    LINES,
    NOW,
    ORDERS,
    SOLD_LINES,
    is_blank,
    day,
    month,
    page,
    seconds_between,
)
from tillhouse.plans.lakehouse_sql import SILVER_PRODUCTS
from tillhouse.plans.ordering_sql import ORDER_STATES, PAYMENT_STATES

_EXPORT_TIMESTAMP = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
_MOVEMENTS = "(SELECT DISTINCT * FROM stock_movements)"
_PRODUCT_CHANGES = "(SELECT DISTINCT * FROM product_changes WHERE change_type IN ('Created', 'Updated', 'Deleted'))"
_CUMULATIVE_REQUESTED_QUANTITY = (
    "sum(quantity) OVER (PARTITION BY order_id, product_id ORDER BY line_number)"
)
_OPEN_RESERVATIONS = f"""(
    SELECT order_id, product_id,
           sum(CASE WHEN kind = 'Reserve' THEN quantity WHEN kind IN ('Release', 'Fulfil') THEN -quantity::BIGINT END)
               AS units
    FROM {_MOVEMENTS} WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING units > 0)"""

CHECK_RESERVATIONS = f"""
    WITH lines AS (
        SELECT order_id, line_number, product_id, {is_blank('product_id')} OR coalesce(quantity, 0) <= 0 AS is_bad,
               CASE WHEN quantity_on_hand IS NULL THEN 'not_found'
                    WHEN {_CUMULATIVE_REQUESTED_QUANTITY} > quantity_on_hand::BIGINT - quantity_reserved THEN 'insufficient' END AS fault
        FROM {LINES} LEFT JOIN inventory_items USING (product_id))
    SELECT order_id, if(is_invalid, 'invalid', coalesce(fault, 'reserved')) AS outcome,
           if(is_invalid, NULL, line_number) AS failed_line, if(is_invalid, NULL, product_id) AS failed_product_id,
           if(outcome = 'reserved', created_at + INTERVAL 30 MINUTE, NULL) AS expires_at
    FROM (SELECT *, coalesce(len(items), 0) = 0 OR order_id IN (SELECT order_id FROM lines WHERE is_bad) AS is_invalid
          FROM {ORDERS})
    LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM lines WHERE fault IS NOT NULL ORDER BY line_number)
    USING (order_id)"""

CATALOG_STOCK_OUTCOMES = f"""
    SELECT order_id, line_number, product_id, quantity,
           CASE WHEN faults = 0 THEN 'reserved' WHEN faults_so_far = 0 THEN 'rolled_back'
                WHEN faults_so_far = 1 AND fault IS NOT NULL THEN 'failed' ELSE 'skipped' END AS outcome,
           if(outcome = 'failed', fault, NULL) AS failure_reason
    FROM (SELECT *, count(fault) OVER (PARTITION BY order_id) AS faults,
                 count(fault) OVER (PARTITION BY order_id ORDER BY line_number) AS faults_so_far
          FROM (SELECT order_id, line_number, product_id, quantity,
                       CASE WHEN name IS NULL THEN 'not_found' WHEN NOT is_active THEN 'inactive'
                            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
                            WHEN {_CUMULATIVE_REQUESTED_QUANTITY} > stock_quantity THEN 'insufficient' END AS fault
                FROM {LINES} LEFT JOIN products USING (product_id)))"""

STOCK_LEDGER = f"""
    SELECT *, reserved < 0 OR reserved > on_hand AS is_broken
    FROM (SELECT movement_id, product_id, kind, moved_at, quantity,
                 (coalesce(quantity_on_hand, 0) + sum(if(kind = 'Adjust', quantity, 0)) OVER so_far
                  - sum(if(kind = 'Fulfil', quantity, 0)) OVER so_far)::BIGINT AS on_hand,
                 (coalesce(quantity_reserved, 0) + sum(if(kind = 'Reserve', quantity, 0)) OVER so_far
                  - sum(if(kind IN ('Release', 'Fulfil'), quantity, 0)) OVER so_far)::BIGINT AS reserved
          FROM {_MOVEMENTS} LEFT JOIN inventory_items USING (product_id)
          WINDOW so_far AS (PARTITION BY product_id ORDER BY moved_at, movement_id))"""

_CLOSING_STOCK = f"""(
    SELECT product_id, product_name, reorder_level, reorder_quantity,
           coalesce(on_hand, quantity_on_hand) AS on_hand, coalesce(reserved, quantity_reserved) AS reserved
    FROM inventory_items
    LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM ({STOCK_LEDGER}) ORDER BY moved_at DESC, movement_id DESC)
    USING (product_id))"""

FULFIL_RESERVATIONS = f"""
    SELECT product_id, count(units) AS holds_fulfilled, coalesce(sum(units), 0)::BIGINT AS units_fulfilled,
           on_hand - units_fulfilled AS quantity_on_hand, reserved - units_fulfilled AS quantity_reserved
    FROM {_CLOSING_STOCK}
    LEFT JOIN (SELECT * FROM {_OPEN_RESERVATIONS}
               WHERE order_id IN (SELECT order_id FROM order_events WHERE event_type = 'PaymentProcessed'))
    USING (product_id) GROUP BY product_id, on_hand, reserved"""

RESTORE_CANCELLED_STOCK = f"""
    SELECT product_id, count(*) AS cancelled_orders, sum(units)::BIGINT AS restored_units,
           stock_quantity IS NOT NULL AS product_known, stock_quantity::BIGINT AS stock_before,
           stock_quantity + restored_units AS stock_after
    FROM {_OPEN_RESERVATIONS} JOIN ({ORDER_STATES}) USING (order_id) LEFT JOIN products USING (product_id)
    WHERE status = 'Cancelled' GROUP BY product_id, stock_quantity"""

APPLY_ADJUSTMENTS = f"""
    WITH RECURSIVE steps AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY moved_at, movement_id) AS turn
        FROM {_MOVEMENTS} LEFT JOIN inventory_items USING (product_id) WHERE kind = 'Adjust'),
    states(movement_id, product_id, quantity, outcome, on_hand_after, turn) AS (
        SELECT DISTINCT NULL::BIGINT, product_id, NULL::INT, NULL::VARCHAR, quantity_on_hand::BIGINT, 0::BIGINT
        FROM steps
        UNION ALL
        SELECT s.movement_id, s.product_id, s.quantity, CASE
                   WHEN {is_blank('s.product_id')} OR {is_blank('reason')} OR s.quantity = 0 OR length(reason) > 500
                       THEN 'invalid'
                   WHEN quantity_on_hand IS NULL THEN 'not_found' WHEN s.quantity > 0 THEN 'restocked'
                   WHEN -s.quantity::BIGINT > on_hand_after - quantity_reserved THEN 'insufficient'
                   ELSE 'removed' END AS verdict,
               on_hand_after + if(verdict IN ('restocked', 'removed'), s.quantity, 0), s.turn
        FROM states JOIN steps s ON s.product_id = states.product_id AND s.turn = states.turn + 1)
    SELECT * EXCLUDE (turn) FROM states WHERE turn > 0"""

INIT_INVENTORY = f"""
    SELECT * EXCLUDE (last_restocked_at, updated_at), false AS inserted FROM inventory_items
    UNION ALL
    SELECT product_id, coalesce(name, ''), coalesce(stock_quantity, 0), 0, 10, 50, changed_at, true
    FROM {_PRODUCT_CHANGES} WHERE change_type = 'Created' AND product_id NOT IN (SELECT product_id FROM inventory_items)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at, change_id) = 1"""

STOCK_STATUS = """
    SELECT product_id, product_name, quantity_on_hand::BIGINT - quantity_reserved AS available,
           available <= reorder_level AS is_low_stock,
           CASE WHEN quantity_on_hand = 0 THEN 'Out of Stock' WHEN available <= 10 THEN 'Low Stock'
                ELSE 'In Stock' END AS badge,
           available BETWEEN 1 AND 10 AS in_low, quantity_on_hand = 0 AS in_out, available > 10 AS in_normal
    FROM inventory_items"""

REORDER_SUGGESTIONS = f"""
    SELECT product_id, product_name, on_hand - reserved AS available, reorder_level,
           ceil((reorder_level + 1::BIGINT - available) / lot)::BIGINT * lot AS suggested_units
    FROM (SELECT *, greatest(reorder_quantity, 1) AS lot FROM {_CLOSING_STOCK}) WHERE available <= reorder_level"""

UNSTOCKED_PRODUCTS = """
    SELECT product_id, name, category, stock_quantity FROM products
    WHERE is_active AND product_id NOT IN (SELECT product_id FROM inventory_items)"""

INVENTORY_TURNOVER = f"""
    SELECT product_id, {month('moved_at')} AS month_start,
           sum(if(kind = 'Fulfil', quantity, 0))::BIGINT AS units_fulfilled,
           first(on_hand_before ORDER BY moved_at, movement_id) AS opening_on_hand,
           last(on_hand ORDER BY moved_at, movement_id) AS closing_on_hand,
           CASE WHEN opening_on_hand + closing_on_hand > 0
                THEN units_fulfilled / ((opening_on_hand + closing_on_hand) / 2) END AS turnover
    FROM (SELECT *, coalesce(lag(on_hand) OVER (PARTITION BY product_id ORDER BY moved_at, movement_id),
                             quantity_on_hand, 0) AS on_hand_before
          FROM ({STOCK_LEDGER}) LEFT JOIN inventory_items USING (product_id))
    GROUP BY 1, 2"""

RESERVATION_HEALTH = f"""
    SELECT {day('reserved_at')} AS start_date, count(*) AS reservations, count(fulfilled_at) AS fulfilled,
           count(released_at) FILTER (fulfilled_at IS NULL) AS released,
           reservations - fulfilled - released AS still_open,
           count(*) FILTER (fulfilled_at IS NULL AND released_at IS NULL AND reserved_at < {NOW} - INTERVAL 30 MINUTE)
               AS expired,
           fulfilled / reservations AS success_rate,
           avg({seconds_between('reserved_at', 'coalesce(fulfilled_at, released_at)')}) AS mean_held_seconds
    FROM (SELECT min(moved_at) FILTER (kind = 'Reserve') AS reserved_at,
                 min(moved_at) FILTER (kind = 'Fulfil') AS fulfilled_at,
                 min(moved_at) FILTER (kind = 'Release') AS released_at
          FROM stock_movements WHERE order_id IS NOT NULL GROUP BY order_id, product_id)
    WHERE reserved_at IS NOT NULL GROUP BY 1"""

SAGA_METRICS = f"""
    WITH shortfalls AS (
        SELECT order_id FROM {_MOVEMENTS} WHERE order_id IS NOT NULL GROUP BY order_id, product_id
        HAVING sum(if(kind = 'Release', quantity, 0)) < sum(quantity) FILTER (kind = 'Reserve')),
    sagas AS (
        SELECT (SELECT min(occurred_at) FROM order_events
                WHERE order_id = o.order_id AND event_type = 'ReservationFailed') AS failed_at,
               (SELECT max(moved_at) FROM stock_movements
                WHERE order_id = o.order_id AND kind = 'Release') AS released_at,
               EXISTS (SELECT 1 FROM stock_movements WHERE order_id = o.order_id AND kind = 'Reserve') AS has_held,
               order_id IN (SELECT order_id FROM shortfalls) AS is_short
        FROM {ORDERS} o)
    SELECT count(*) AS total_orders, count(failed_at) AS failed_orders,
           count(failed_at) FILTER (has_held) AS partial_orders, count(latency) AS restored_orders,
           failed_orders / nullif(total_orders, 0) AS compensation_rate,
           partial_orders / nullif(failed_orders, 0) AS partial_success_rate,
           restored_orders / nullif(partial_orders, 0) AS restoration_rate,
           avg(if(latency < 0, 0, latency)) AS mean_latency_seconds
    FROM (SELECT *, if(has_held AND NOT is_short, {seconds_between('failed_at', 'released_at')}, NULL) AS latency FROM sagas)"""

CATALOG_MERGE = f"""
    WITH batch AS (
        SELECT DISTINCT ON (product_id) * FROM {_PRODUCT_CHANGES} WHERE changed_at >= {_EXPORT_TIMESTAMP}
        ORDER BY changed_at DESC, change_id DESC)
    SELECT *, 'kept' AS merge_action FROM products WHERE product_id NOT IN (SELECT product_id FROM batch)
    UNION ALL
    SELECT product_id, batch.name, description, batch.price, batch.stock_quantity, category, image_url,
           coalesce(is_active, true), coalesce(created_at, changed_at), changed_at,
           if(created_at IS NULL, 'inserted', 'updated')
    FROM batch LEFT JOIN products USING (product_id) WHERE change_type != 'Deleted'"""


def _build_replica_query(condition: str) -> str:
    return f"""
        SELECT product_id, name, price, stock_quantity,
               max(changed_at) FILTER (inserts) OVER (PARTITION BY product_id) AS created_at, changed_at AS updated_at
        FROM (SELECT *, change_type = 'Created' OR lag(change_type, 1, 'Deleted') OVER in_turn = 'Deleted' AS inserts,
                     lead(change_id) OVER in_turn IS NULL AS is_last
              FROM {_PRODUCT_CHANGES} WHERE {condition}
              WINDOW in_turn AS (PARTITION BY product_id ORDER BY changed_at, change_id))
        QUALIFY is_last AND change_type != 'Deleted'"""


CATALOG_REPLICA_STREAM = _build_replica_query("true")

CATALOG_SNAPSHOT = _build_replica_query(f"changed_at < {_EXPORT_TIMESTAMP}")

RESYNC_CATALOG = f"""
    SELECT product_id, if(r.product_id IS NULL, 'missing', 'changed') AS reason, p.name, p.price, p.stock_quantity
    FROM products p LEFT JOIN ({CATALOG_SNAPSHOT}) r USING (product_id)
    WHERE is_active AND (p.name IS DISTINCT FROM r.name OR p.price IS DISTINCT FROM r.price
                         OR p.stock_quantity IS DISTINCT FROM r.stock_quantity)"""

SEARCH_PRODUCTS = page(
    """SELECT product_id, name, price FROM products
       WHERE is_active AND category = 'Cookware' AND price BETWEEN 5 AND 80
         AND regexp_matches(translate(concat(name, ' ', description), 'KETLANR', 'ketlanr'), 'kettle|lantern')""",
    "name, product_id",
    1,
)

PRICE_HISTORY = f"""
    SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
           price, valid_to IS NULL AS is_current
    FROM (SELECT product_id, event_timestamp AS valid_from, price FROM ({SILVER_PRODUCTS})
          WHERE event_timestamp IS NOT NULL AND price IS NOT NULL
          QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_timestamp))"""

ORDER_PRICE_AUDIT = f"""
    SELECT order_id, line_number, l.product_id, unit_price, price AS catalog_price,
           CASE WHEN price IS NULL THEN 'no_price' WHEN price > unit_price THEN 'underpriced' ELSE 'overpriced' END
               AS finding,
           unit_price::DECIMAL(38, 2) - price AS difference
    FROM {LINES} l LEFT JOIN ({PRICE_HISTORY}) h
      ON h.product_id = l.product_id AND valid_from <= created_at AND created_at < coalesce(valid_to, 'infinity')
    WHERE l.product_id IS NOT NULL AND unit_price IS NOT NULL AND price IS DISTINCT FROM unit_price"""

PRICE_ELASTICITY = f"""
    WITH dates AS (
        SELECT unnest(generate_series(min(ordered), max(ordered), INTERVAL 1 DAY)) AS midnight
        FROM (SELECT {day('created_at')} AS ordered FROM placed_orders)),
    sold AS (
        SELECT product_id, {day('created_at')}::TIMESTAMP AS midnight, sum(quantity) AS units
        FROM {SOLD_LINES} GROUP BY 1, 2),
    observed AS (
        SELECT product_id, price::DOUBLE AS price, coalesce(units, 0) AS units
        FROM ({PRICE_HISTORY})
        JOIN dates ON timezone('UTC', midnight) >= valid_from AND (timezone('UTC', midnight) < valid_to OR is_current)
        LEFT JOIN sold USING (product_id, midnight) WHERE price > 0)
    SELECT product_id, count(*) AS observed_days, sum(units)::BIGINT AS total_units, avg(price) AS mean_price,
           CASE WHEN min(price) < max(price) AND total_units > 0
                THEN regr_slope(units, price) * mean_price / avg(units) END AS elasticity
    FROM observed GROUP BY 1"""

LOW_STOCK_ALERTS_STREAM = f"""
    SELECT movement_id, product_id, moved_at AS alerted_at, on_hand - reserved AS available, reorder_level,
           min(moved_at) FILTER (on_hand - reserved > reorder_level)
               OVER (in_turn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS cleared_at
    FROM ({STOCK_LEDGER}) JOIN inventory_items USING (product_id)
    WINDOW in_turn AS (PARTITION BY product_id ORDER BY moved_at, movement_id)
    QUALIFY available <= reorder_level AND reorder_level < coalesce(
        lag(on_hand - reserved) OVER in_turn, quantity_on_hand::BIGINT - quantity_reserved)"""

ORDER_SAGA_AUDIT = f"""
    WITH paid AS (
        SELECT order_id, count(*) FILTER (status = 'Completed') AS completed,
               count(*) FILTER (status = 'Refunded') AS refunded
        FROM ({PAYMENT_STATES}) GROUP BY 1),
    audited AS (
        SELECT order_id, status, coalesce(completed, 0) AS completed_payments,
               coalesce(refunded, 0) AS refunded_payments, coalesce(held, 0)::BIGINT AS held_units
        FROM ({ORDER_STATES}) LEFT JOIN paid USING (order_id)
        LEFT JOIN (SELECT order_id, sum(units) AS held FROM {_OPEN_RESERVATIONS} GROUP BY 1) USING (order_id))
    SELECT order_id, finding, * EXCLUDE (order_id, finding) FROM (
        SELECT *, 'charged_twice' AS finding FROM audited WHERE completed_payments > 1
        UNION ALL SELECT *, 'paid_but_pending' FROM audited WHERE status = 'Pending' AND completed_payments > 0
        UNION ALL SELECT *, 'refund_due' FROM audited
                  WHERE status IN ('Cancelled', 'Refunded') AND completed_payments > 0
        UNION ALL SELECT *, 'shipped_unpaid' FROM audited
                  WHERE status IN ('Shipped', 'Delivered') AND completed_payments = 0 AND refunded_payments = 0
        UNION ALL SELECT *, 'stock_still_held' FROM audited
                  WHERE status IN ('Shipped', 'Delivered', 'Cancelled', 'Refunded') AND held_units > 0)"""

RELEASE_STALE_HOLDS = f"""
    WITH RECURSIVE due AS (
        SELECT order_id, product_id, units::BIGINT AS quantity, expires_at, reserved,
               CASE WHEN order_id IN (SELECT order_id FROM order_events WHERE event_type = 'PaymentFailed')
                    THEN 'payment_failed' WHEN expires_at < {NOW} THEN 'expired' END AS reason
        FROM {_OPEN_RESERVATIONS}
        JOIN (SELECT order_id, product_id, min(moved_at) + INTERVAL 30 MINUTE AS expires_at
              FROM stock_movements WHERE kind = 'Reserve' GROUP BY 1, 2) USING (order_id, product_id)
        LEFT JOIN {_CLOSING_STOCK} USING (product_id)
        WHERE order_id NOT IN (SELECT order_id FROM order_events WHERE event_type = 'PaymentProcessed')),
    steps AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY expires_at, order_id) AS turn
        FROM due WHERE reason IS NOT NULL),
    states(product_id, turn, outcome, reserved_after) AS (
        SELECT DISTINCT product_id, 0::BIGINT, NULL::VARCHAR, reserved::BIGINT FROM steps
        UNION ALL
        SELECT s.product_id, s.turn,
               CASE WHEN reserved_after IS NULL THEN 'not_found' WHEN quantity > reserved_after THEN 'refused'
                    ELSE 'released' END,
               reserved_after - if(quantity > reserved_after, 0, quantity)
        FROM states JOIN steps s ON s.product_id = states.product_id AND s.turn = states.turn + 1)
    SELECT order_id, product_id, quantity, expires_at, reason, outcome, reserved_after
    FROM steps JOIN states USING (product_id, turn)"""
