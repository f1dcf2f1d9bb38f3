"""DuckDB SQL equivalents of the account plans, using their default arguments."""

from tillhouse.plans.common_sql import ORDERS, ZERO_GUID, is_blank, month


def _has_text_up_to(column: str, max_length: int) -> str:
    return f"(NOT {is_blank(column)} AND length({column}) <= {max_length})"


_REQUESTS = "(SELECT DISTINCT * FROM customer_requests)"
_IS_EMAIL = "(len(string_split(email, '@')) = 2 AND email LIKE '_%@_%')"
_HAS_VALID_PROFILE = f"""(
    {_has_text_up_to('first_name', 100)} AND {_has_text_up_to('last_name', 100)} AND ({is_blank('phone_number')} OR length(phone_number) <= 20)
)"""
_ADDRESS_RULES = {
    field: _has_text_up_to(f"address.{field}", max_length)
    for field, max_length in (
        ("street", 200),
        ("city", 100),
        ("state", 100),
        ("postal_code", 20),
        ("country", 100),
    )
}
_DELETED_CUSTOMER_IDS = (
    "(SELECT customer_id FROM customer_requests WHERE action = 'Delete')"
)

# (table, customer ID column, whether erasure deletes the rows instead of anonymising them)
_PERSONAL_DATA_TABLES = (
    ("customer_requests", "customer_id", True),
    ("behaviour_events", "customer_id", True),
    ("placed_orders", "customer_id", False),
    ("payment_events", "user_id", False),
    ("bronze_events", "data.customer_id", False),
)

REGISTER_CUSTOMERS = f"""
    SELECT request_id, customer_id, lower(email) AS email,
           CASE WHEN NOT is_valid THEN 'invalid' WHEN turn = 1 THEN 'registered' ELSE 'duplicate' END AS outcome,
           if(outcome = 'registered', first_name || ' ' || last_name, NULL) AS full_name
    FROM (SELECT *, coalesce({_IS_EMAIL} AND {_HAS_VALID_PROFILE}, false) AS is_valid,
                 row_number() OVER (PARTITION BY is_valid, lower(email) ORDER BY requested_at, request_id) AS turn
          FROM {_REQUESTS} WHERE action = 'Register')"""

_PROFILES = f"""
    WITH history AS (
        SELECT *, row_number() OVER in_turn AS turn,
               action = 'AddAddress' AND address.address_id IS NOT NULL AND {' AND '.join(_ADDRESS_RULES.values())}
                   AS adds
        FROM (SELECT r.* FROM {_REQUESTS} r LEFT JOIN ({REGISTER_CUSTOMERS}) USING (request_id)
              QUALIFY bool_or(outcome = 'registered')
                      OVER (PARTITION BY r.customer_id ORDER BY requested_at, request_id))
        WINDOW in_turn AS (PARTITION BY customer_id ORDER BY requested_at, request_id)),
    effects AS (
        SELECT *, turn = 1 OR action = 'Update' AND {_HAS_VALID_PROFILE} AS sets_details,
               adds AND (address.is_default OR count(*) FILTER (adds) OVER (PARTITION BY customer_id ORDER BY turn) = 1)
               OR action = 'SetDefault'
                  AND bool_or(adds) OVER (PARTITION BY customer_id, address.address_id ORDER BY turn) AS sets_default
        FROM history)
    SELECT customer_id, lower(first(email ORDER BY turn)) AS email,
           last(first_name ORDER BY turn) FILTER (sets_details) AS first_name,
           last(last_name ORDER BY turn) FILTER (sets_details) AS last_name,
           last(phone_number ORDER BY turn) FILTER (sets_details) AS phone_number,
           count(*) FILTER (adds) AS address_count,
           last(address.address_id ORDER BY turn) FILTER (sets_default) AS default_address_id,
           coalesce(string_agg(address.address_id, ',' ORDER BY turn) FILTER (adds), '') AS address_ids,
           min(requested_at) AS created_at,
           max(requested_at) FILTER (sets_details OR adds OR sets_default) AS updated_at,
           first(request_id ORDER BY turn) AS first_request
    FROM effects GROUP BY 1 HAVING NOT bool_or(action = 'Delete')"""

CUSTOMER_PROFILES = f"SELECT * EXCLUDE (address_ids, created_at, updated_at, first_request) FROM ({_PROFILES})"

LIST_CUSTOMERS = f"""
    SELECT position, (position + 9) // 10 AS page, customer_id, email, first_name, last_name, phone_number, address_ids,
           created_at, updated_at, total_count, (total_count + 9) // 10 AS total_pages, page > 1 AS has_previous,
           page < total_pages AS has_next
    FROM (SELECT *, row_number() OVER (ORDER BY created_at, first_request) AS position, count(*) OVER () AS total_count
          FROM ({_PROFILES}))"""

ORPHAN_ORDERS = f"""
    WITH profiles AS ({CUSTOMER_PROFILES})
    SELECT order_id, customer_id, created_at, total_amount,
           (SELECT customer_id FROM profiles WHERE email = lower(customer_email)) AS suggested_customer_id
    FROM {ORDERS} ANTI JOIN profiles USING (customer_id)"""

CUSTOMER_ACTIVITY = f"""
    SELECT {month('requested_at')} AS month_start, count(*) FILTER (outcome = 'registered') AS profiles_created,
           count(*) FILTER (action = 'Update') AS update_requests,
           count(*) FILTER (action = 'AddAddress') AS address_requests,
           count(DISTINCT r.customer_id) AS active_customers
    FROM {_REQUESTS} r LEFT JOIN ({REGISTER_CUSTOMERS}) USING (request_id) GROUP BY 1"""

LINKED_ACCOUNTS = f"""
    WITH RECURSIVE details AS (
        SELECT customer_id, ['email', lower(email)] AS detail FROM customer_requests WHERE {_IS_EMAIL}
        UNION
        SELECT customer_id, ['phone', digits]
        FROM (SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM customer_requests)
        WHERE length(digits) >= 7 AND digits NOT LIKE '%0000000'
        UNION
        SELECT customer_id, ['home', address.street, address.postal_code] FROM customer_requests
        WHERE NOT {is_blank('address.street')} AND NOT {is_blank('address.postal_code')}),
    links AS (SELECT DISTINCT a.customer_id AS near, b.customer_id AS far FROM details a JOIN details b USING (detail)),
    reach(customer_id, other) AS (
        SELECT customer_id, customer_id FROM customer_requests
        UNION
        SELECT customer_id, far FROM reach JOIN links ON near = other)
    SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""

CUSTOMER_ERASURE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before,
               count(*) FILTER (is_erased AND {delete_rows}) AS rows_removed,
               count(*) FILTER (is_erased AND NOT {delete_rows}) AS rows_anonymised,
               rows_before - rows_removed AS rows_after
        FROM (SELECT {customer_id_column} IN {_DELETED_CUSTOMER_IDS} AS is_erased FROM {table})"""
    for table, customer_id_column, delete_rows in _PERSONAL_DATA_TABLES
)

_CUSTOMER_RECORDS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {customer_id_expr} AS named, {order_id_expr} AS order_id FROM (SELECT DISTINCT * FROM {table})"
    for table, customer_id_expr, order_id_expr in (
        ("customer_requests", "customer_id", "NULL"),
        ("export_requests", "customer_id", "NULL"),
        ("behaviour_events", "customer_id", "NULL"),
        ("placed_orders", "customer_id", "order_id"),
        ("payment_events", "user_id", "order_id"),
        ("bronze_events", "data.customer_id", "data.order_id"),
        ("order_events", "NULL", "order_id"),
        ("stock_movements", "NULL", "order_id"),
    )
)

CUSTOMER_DATA_EXPORT = f"""
    WITH records AS ({_CUSTOMER_RECORDS}),
    owners AS (SELECT DISTINCT order_id, named AS customer_id FROM records)
    SELECT customer_id, table_name, count(*) AS record_count
    FROM (SELECT named AS customer_id, table_name FROM records
          UNION ALL
          SELECT customer_id, table_name FROM records JOIN owners USING (order_id) WHERE named IS NULL)
    WHERE customer_id IN (SELECT customer_id FROM export_requests) GROUP BY 1, 2"""


def _validation_query(record_type: str, id_column: str, rows: str, **rules: str) -> str:
    failed_fields = ", ".join(
        f"if({rule}, NULL, '{field}')" for field, rule in rules.items()
    )
    return f"""
        SELECT DISTINCT '{record_type}' AS record_type, {id_column} AS record_id,
               concat_ws(',', {failed_fields}) = '' AS accepted, concat_ws(',', {failed_fields}) AS failed_fields
        FROM {rows}"""


VALIDATE_RECORDS = " UNION ALL ".join(
    [
        _validation_query(
            "product",
            "change_id",
            "product_changes WHERE change_type IN ('Created', 'Updated')",
            product_id=f"NOT {is_blank('product_id')}",
            name=f"NOT {is_blank('name')}",
            price="price > 0",
            stock_quantity="stock_quantity >= 0",
        ),
        _validation_query(
            "payment",
            "event_id",
            "payment_events WHERE action = 'Create'",
            amount="amount >= 0",
            currency=f"NOT {is_blank('currency')} AND length(currency) = 3",
            order_id=f"order_id != {ZERO_GUID}",
            user_id=f"user_id != {ZERO_GUID}",
        ),
        _validation_query(
            "cart_item",
            "event_id",
            "behaviour_events WHERE event_type = 'AddToCart'",
            product_id=f"NOT {is_blank('product_id')}",
            product_name=f"NOT {is_blank('product_name')}",
            price="price > 0",
            quantity="quantity > 0",
        ),
        _validation_query(
            "address",
            "request_id",
            "customer_requests WHERE action = 'AddAddress'",
            **_ADDRESS_RULES,
        ),
    ]
)
