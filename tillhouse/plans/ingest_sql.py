"""DuckDB SQL reference queries for the ingest plans, using their default arguments."""

from tillhouse.plans.common_sql import NOW, TODAY, day, is_guid, seconds_between
from tillhouse.plans.lakehouse_sql import (
    GOLD_DAILY_ORDERS,
    GOLD_DIGEST,
    SILVER_INVENTORY,
    SILVER_ORDERS,
    SILVER_PAYMENTS,
    SILVER_PRODUCTS,
)


def _json_text(path: str) -> str:
    return f"json_extract_string(doc, '$.{path}')"


def _json_decimal(path: str) -> str:
    return f"try_cast({_json_text(path)} AS DECIMAL(18, 2))"


def _json_int(path: str) -> str:
    return (
        rf"try_cast(regexp_extract({_json_text(path)}, '^(-?\d+)(\.0+)?$', 1) AS INT)"
    )


def _parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""try_cast(CASE WHEN regexp_full_match({expr}, '{pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN {expr}
                              WHEN regexp_full_match({expr}, '{pattern}') THEN {expr} || 'Z' END AS TIMESTAMPTZ)"""


def _for_event_types(expr: str, *event_types: str) -> str:
    in_list = ", ".join(f"'{event_type}Event'" for event_type in event_types)
    return f"CASE WHEN event_type IN ({in_list}) THEN {expr} END"


_IS_FACT = (
    "event_type IN ('OrderEvent', 'PaymentEvent', 'ProductEvent', 'InventoryEvent')"
)

_ENVELOPES = f"""(
    SELECT *, CASE WHEN json_type(doc, '$.EventType') = 'VARCHAR' THEN {_json_text('EventType')} END AS event_type,
           {_parse_timestamp(_json_text('Timestamp'))} AS event_timestamp
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM hub_messages))"""

_MESSAGES = """(
    SELECT DISTINCT message_id, message_type, sent_at, CASE WHEN json_type(payload) = 'OBJECT' THEN payload END AS doc
    FROM (SELECT *, coalesce(json_extract(try_cast(body AS JSON), '$.message'), try_cast(body AS JSON)) AS payload
          FROM bus_messages))"""

_CAPTURED = f"""(
    SELECT *, {_parse_timestamp("json_extract_string(doc, time_path)")} AS event_timestamp,
           CASE WHEN doc IS NULL THEN 'unreadable_payload' WHEN event_timestamp IS NULL THEN 'unreadable_time'
                WHEN NOT {is_guid("json_extract_string(doc, id_path)")} THEN 'malformed_id' END AS rejection
    FROM {_MESSAGES} JOIN (VALUES
        ('OrderCreated', 'OrderEvent', '$.createdAt', '$.orderId'),
        ('PaymentProcessed', 'PaymentEvent', '$.processedAt', '$.paymentId'),
        ('ProductCreated', 'ProductEvent', '$.createdAt', '$.productId'),
        ('ProductReserved', 'InventoryEvent', '$.reservedAt', '$.productId')
    ) kinds(message_type, event_type, time_path, id_path) USING (message_type))"""

CAPTURE_FACTS_STREAM = f"""
    SELECT message_id, event_type, event_timestamp,
           {_for_event_types(_json_text('orderId'), 'Order', 'Payment', 'Inventory')} AS order_id,
           {_for_event_types(_json_text('customerId'), 'Order')} AS customer_id,
           {_for_event_types(_json_text('paymentId'), 'Payment')} AS payment_id,
           {_for_event_types(_json_text('productId'), 'Product', 'Inventory')} AS product_id,
           coalesce({_for_event_types(_json_decimal('totalAmount'), 'Order')}, {_for_event_types(_json_decimal('amount'), 'Payment')},
                    {_for_event_types(_json_decimal('price'), 'Product')}) AS amount,
           coalesce({_for_event_types("'Created'", 'Order')}, {_for_event_types(_json_text('status'), 'Payment')}) AS status,
           {_for_event_types("coalesce(json_array_length(doc, '$.items'), 0)::INT", 'Order')} AS item_count,
           {_for_event_types(_json_text('currency'), 'Payment')} AS payment_method,
           {_for_event_types(_json_text('name'), 'Product')} AS name,
           {_for_event_types("'Uncategorized'", 'Product')} AS category,
           {_for_event_types(f"try_cast(-{_json_int('quantity')}::BIGINT AS INT)", 'Inventory')} AS quantity_change,
           {_for_event_types('0', 'Inventory')} AS quantity_after,
           coalesce({_for_event_types("'Created'", 'Product')}, {_for_event_types("'Reserved'", 'Inventory')}) AS detail_type
    FROM {_CAPTURED} WHERE rejection IS NULL"""

CAPTURE_REJECTIONS = f"SELECT message_id, message_type, sent_at, rejection FROM {_CAPTURED} WHERE rejection IS NOT NULL"

HUB_TO_BRONZE_STREAM = f"""
    SELECT event_type, event_timestamp, year({day('event_timestamp')})::INT AS year,
           month({day('event_timestamp')})::INT AS month, day({day('event_timestamp')})::INT AS day,
           partition_id, sequence_number, byte_offset, enqueued_time, body
    FROM {_ENVELOPES} WHERE event_type != '' AND event_timestamp IS NOT NULL"""

ROUTE_EVENTS_STREAM = f"""
    SELECT event_type, partition_id, sequence_number, event_timestamp,
           {_for_event_types(_json_text('Data.OrderId'), 'Order', 'Payment', 'Inventory')} AS order_id,
           {_for_event_types(_json_text('Data.CustomerId'), 'Order')} AS customer_id,
           {_for_event_types(_json_decimal('Data.TotalAmount'), 'Order')} AS total_amount,
           {_for_event_types(_json_text('Data.Status'), 'Order', 'Payment')} AS status,
           {_for_event_types(_json_int('Data.ItemCount'), 'Order')} AS item_count,
           {_for_event_types(_json_text('Data.PaymentId'), 'Payment')} AS payment_id,
           {_for_event_types(_json_decimal('Data.Amount'), 'Payment')} AS amount,
           {_for_event_types(_json_text('Data.PaymentMethod'), 'Payment')} AS payment_method,
           {_for_event_types(_json_text('Data.ProductId'), 'Product', 'Inventory')} AS product_id,
           {_for_event_types(_json_text('Data.Name'), 'Product')} AS name,
           {_for_event_types(_json_text('Data.Category'), 'Product')} AS category,
           {_for_event_types(_json_decimal('Data.Price'), 'Product')} AS price,
           {_for_event_types(_json_int('Data.QuantityChange'), 'Inventory')} AS quantity_change,
           {_for_event_types(_json_int('Data.QuantityAfter'), 'Inventory')} AS quantity_after,
           {_for_event_types(_json_text('Data.EventType'), 'Product', 'Inventory')} AS detail_type
    FROM {_ENVELOPES} WHERE {_IS_FACT}"""

NOTIFICATION_OUTBOX_STREAM = f"""
    SELECT message_id, notification_type, {_json_text('orderId')} AS order_id,
           CASE WHEN message_type = 'OrderCreated' THEN {_json_text('customerId')} END AS user_id,
           title || ' - Order #' || order_id AS subject, 'PENDING' AS status, sent_at AS created_at
    FROM {_MESSAGES} JOIN (VALUES
        ('OrderCreated', 'ORDER_CONFIRMATION', 'Order Confirmation'),
        ('PaymentProcessed', 'PAYMENT_SUCCESS', 'Payment Successful'),
        ('PaymentFailed', 'PAYMENT_FAILED', 'Payment Failed')
    ) kinds(message_type, notification_type, title) USING (message_type)
    WHERE order_id IS NOT NULL"""

BUS_ORDER_LINES = f"""
    SELECT message_id, order_id, customer_id, created_at, line_number::INT AS line_number,
           {_json_text('productId')} AS product_id, {_json_int('quantity')} AS quantity, {_json_decimal('unitPrice')} AS unit_price
    FROM (SELECT *, unnest(items) AS doc, generate_subscripts(items, 1) AS line_number
          FROM (SELECT message_id, {_json_text('orderId')} AS order_id, {_json_text('customerId')} AS customer_id,
                       {_parse_timestamp(_json_text('createdAt'))} AS created_at, json_extract(doc, '$.items[*]') AS items
                FROM {_MESSAGES} WHERE message_type = 'OrderCreated'))"""

# Union of bronze and the valid event log messages. Log IDs sort after all bronze IDs, by partition and sequence number.
_BRONZE_AND_BACKLOG = f"""
    SELECT [0, 0, event_id] AS event_id, event_type, event_timestamp, event_processed_utc_time, partition_id,
           event_enqueued_utc_time, data
    FROM bronze_events
    UNION ALL
    SELECT [1, partition_id, sequence_number], event_type, event_timestamp, enqueued_time, partition_id, enqueued_time,
           struct_pack(order_id := {_json_text('Data.OrderId')}, customer_id := {_json_text('Data.CustomerId')},
                       total_amount := {_json_decimal('Data.TotalAmount')}, status := {_json_text('Data.Status')},
                       item_count := {_json_int('Data.ItemCount')}, payment_id := {_json_text('Data.PaymentId')},
                       amount := {_json_decimal('Data.Amount')}, payment_method := {_json_text('Data.PaymentMethod')},
                       product_id := {_json_text('Data.ProductId')}, name := {_json_text('Data.Name')},
                       category := {_json_text('Data.Category')}, price := {_json_decimal('Data.Price')},
                       event_type := {_json_text('Data.EventType')}, quantity_change := {_json_int('Data.QuantityChange')},
                       quantity_after := {_json_int('Data.QuantityAfter')}, tax_amount := {_json_decimal('Data.TaxAmount')},
                       region := {_json_text('Data.Region')})
    FROM {_ENVELOPES} WHERE event_timestamp IS NOT NULL"""


def include_event_log_backlog(query: str) -> str:
    """Wrap a bronze query so that it reads the union of bronze and the event log."""
    return f"""
        WITH everything AS ({_BRONZE_AND_BACKLOG})
        SELECT * FROM (WITH bronze_events AS (SELECT * FROM everything) {query})"""


DAILY_ORDERS_WITH_BACKLOG = include_event_log_backlog(GOLD_DAILY_ORDERS)

HUB_TO_GOLD_INCREMENTAL = include_event_log_backlog(GOLD_DIGEST)

INGEST_HEALTH = f"""
    SELECT expected AS event_type, count(event_id) AS event_count, max(event_timestamp) AS latest_event,
           count(*) FILTER (event_processed_utc_time > {NOW} - INTERVAL 1 HOUR AND event_processed_utc_time <= {NOW})
               AS events_last_hour,
           avg({seconds_between('event_enqueued_utc_time', 'event_processed_utc_time')}) AS mean_lag_seconds,
           count(event_id) FILTER (event_timestamp IS NULL OR CASE
               WHEN expected LIKE 'Order%' THEN data.order_id WHEN expected = 'PaymentEvent' THEN data.payment_id
               ELSE data.product_id END IS NULL) AS unusable_count,
           event_count = 0 AS is_empty,
           count(*) FILTER (event_processed_utc_time >= {NOW} - INTERVAL 2 HOUR) = 0 AS is_stale
    FROM unnest(['OrderEvent', 'PaymentEvent', 'ProductEvent', 'InventoryEvent', 'OrderCreated']) types(expected)
    LEFT JOIN bronze_events b ON b.event_type = expected GROUP BY expected"""

EVENT_FRESHNESS = " UNION ALL ".join(
    f"SELECT '{event_type}' AS event_type, count(*) AS event_count, max(event_timestamp) AS latest_event FROM ({query})"
    for event_type, query in (
        ("OrderEvent", SILVER_ORDERS),
        ("PaymentEvent", SILVER_PAYMENTS),
        ("ProductEvent", SILVER_PRODUCTS),
        ("InventoryEvent", SILVER_INVENTORY),
    )
)

LATEST_EVENTS_BY_TYPE = f"""
    SELECT event_type,
           (row_number() OVER (PARTITION BY event_type ORDER BY event_timestamp DESC, partition_id, sequence_number)
           )::INT AS position,
           event_timestamp, partition_id, sequence_number, {_json_text('Data.OrderId')} AS order_id,
           {_json_text('Data.PaymentId')} AS payment_id, {_json_text('Data.ProductId')} AS product_id,
           {_json_text('Data.Status')} AS status
    FROM (SELECT DISTINCT * FROM {_ENVELOPES}) WHERE {_IS_FACT} AND event_timestamp IS NOT NULL
    QUALIFY position <= 10"""

BRONZE_RETENTION_TIERS = f"""
    SELECT event_type, event_date, ({TODAY} - event_date)::INT AS age_days,
           CASE WHEN age_days > 90 THEN 'archive' WHEN age_days > 30 THEN 'cool' ELSE 'hot' END AS tier, row_count
    FROM (SELECT event_type, {day('coalesce(event_timestamp, event_enqueued_utc_time)')} AS event_date,
                 count(*) AS row_count
          FROM bronze_events GROUP BY 1, 2)"""
