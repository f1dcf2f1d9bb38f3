"""DuckDB expressions shared by the SQL equivalents of the plans."""

NOW = "TIMESTAMPTZ '2026-03-31 20:00:00+00'"
TODAY = "DATE '2026-03-31'"
ZERO_GUID = "'00000000-0000-0000-0000-000000000000'"
IS_PAID = "status IN ('Completed', 'succeeded')"

ORDERS = "(SELECT DISTINCT * FROM placed_orders)"
LINES = f"""(
    SELECT order_id, customer_id, created_at, line_number::INT AS line_number,
           item.product_id AS product_id, item.unit_price AS unit_price, item.quantity AS quantity
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS line_number FROM {ORDERS}))"""
SOLD_LINES = f"(SELECT * FROM {LINES} WHERE product_id IS NOT NULL AND quantity > 0)"


def day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


def month(timestamp: str) -> str:
    """Return SQL for the first day of a timestamp's UTC month."""
    return f"date_trunc('month', {day(timestamp)})::DATE"


def truncate_timestamp(unit: str, timestamp: str) -> str:
    """Return SQL that truncates a timestamp to ``unit`` (e.g. day or minute) in UTC."""
    return f"timezone('UTC', date_trunc('{unit}', timezone('UTC', {timestamp}))::TIMESTAMP)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds elapsed from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def is_blank(column: str) -> str:
    """Return a SQL predicate that checks whether a string is null, empty or only Unicode whitespace."""
    return rf"coalesce(regexp_full_match({column}, '[\x09-\x0d\x85\p{{Z}}]*'), true)"


def is_guid(column: str) -> str:
    """Return a SQL predicate that checks whether a string is a GUID."""
    return f"coalesce(regexp_full_match({column}, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}'), false)"


def mean_to_cents(column: str) -> str:
    """Return a SQL aggregate for the exact mean, rounded half away from zero to two decimal places."""
    total_cents = f"(sum({column}) * 100)::HUGEINT"
    mean_cents = f"sign({total_cents}) * ((2 * abs({total_cents}) + count({column})) // nullif(2 * count({column}), 0))"
    return f"(({mean_cents})::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)"


def page(query: str, order_by: str, page_number: int, page_size: int = 10) -> str:
    """Return SQL for one page of a query's results, with row positions and pagination metadata."""
    return f"""
        SELECT *, ceil(total_count / {page_size})::BIGINT AS total_pages, {page_number} > 1 AS has_previous,
               {page_number} < total_pages AS has_next
        FROM (SELECT row_number() OVER (ORDER BY {order_by}) AS position, *, count(*) OVER () AS total_count
              FROM ({query}))
        WHERE position BETWEEN {(page_number - 1) * page_size + 1} AND {page_number * page_size}"""
