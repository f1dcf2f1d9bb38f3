"""DuckDB SQL equivalents of the dashboard plans, using their default arguments."""

from tillhouse.plans.common_sql import IS_PAID, TODAY, day, month
from tillhouse.plans.lakehouse_sql import (
    CLEAN_SALES,
    GOLD_CATEGORY_PERFORMANCE,
    GOLD_CUSTOMER_METRICS,
    GOLD_DAILY_ORDERS,
    GOLD_DAILY_PAYMENTS,
    GOLD_INVENTORY_SUMMARY,
    GOLD_ORDER_STATUS,
    GOLD_PAYMENT_METRICS,
    GOLD_PRODUCT_PERFORMANCE,
    SILVER_INVENTORY,
    SILVER_ORDERS,
    SILVER_PAYMENTS,
    SILVER_PRODUCTS,
)

_IS_RECENT = "event_timestamp >= TIMESTAMPTZ '2026-03-24 00:00:00+00'"
_SALES = f"""(
    SELECT *, {day('sale_timestamp')} AS sale_date, {month('sale_timestamp')} AS month_start,
           min(sale_date) OVER (PARTITION BY customer_id) AS first_date,
           min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ({CLEAN_SALES}))"""

ANALYTICS_SUMMARY = f"""
    SELECT *, coalesce(total_revenue::DOUBLE / nullif(total_orders, 0), 0) AS avg_order_value,
           successful_payments / nullif(total_payments, 0) AS payment_success_rate
    FROM (SELECT (SELECT count(*) FROM ({SILVER_ORDERS})) AS total_orders, count(*) AS total_payments,
                 count(*) FILTER ({IS_PAID}) AS successful_payments,
                 coalesce(sum(amount) FILTER ({IS_PAID}), 0) AS total_revenue,
                 coalesce(sum(amount), 0) AS payment_volume,
                 (SELECT count(*) FROM ({SILVER_PRODUCTS})) AS total_products,
                 (SELECT count(*) FROM ({SILVER_INVENTORY})) AS total_inventory_events
          FROM ({SILVER_PAYMENTS}))"""

EVENT_KPIS = f"""
    SELECT total_orders, total_revenue AS revenue, avg_order_value AS revenue_per_order, payment_success_rate
    FROM ({ANALYTICS_SUMMARY})"""

DASHBOARD_KPIS = f"""
    SELECT *
    FROM (SELECT sum(total_revenue) AS total_revenue, coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
                 avg(avg_order_value) AS average_order_value FROM ({GOLD_DAILY_ORDERS}))
    POSITIONAL JOIN (
        SELECT coalesce(sum(order_count) FILTER (status IN ('Completed', 'Delivered')) / sum(order_count), 0)
                   AS order_completion_rate FROM ({GOLD_ORDER_STATUS}))
    POSITIONAL JOIN (
        SELECT coalesce(sum(payment_count) FILTER ({IS_PAID}) / sum(payment_count), 0) AS payment_success_rate,
               sum(total_amount) AS total_payment_volume FROM ({GOLD_PAYMENT_METRICS}))
    POSITIONAL JOIN (
        SELECT count(*) AS total_customers, avg(lifetime_value) AS average_customer_ltv
        FROM ({GOLD_CUSTOMER_METRICS}))"""

DAILY_REVENUE_GROWTH = f"""
    WITH days AS (
        SELECT {day('event_timestamp')} AS order_date, coalesce(sum(total_amount), 0) AS revenue
        FROM ({SILVER_ORDERS}) WHERE event_timestamp IS NOT NULL GROUP BY 1)
    SELECT this.*, prior.revenue AS prior_revenue,
           coalesce((this.revenue - prior.revenue)::DOUBLE / nullif(prior.revenue, 0), 0) AS growth
    FROM days this LEFT JOIN days prior ON prior.order_date = this.order_date - 1"""

RECENT_DAILY_ORDERS = f"""
    SELECT {day('event_timestamp')} AS order_date, count(*) AS order_count,
           coalesce(sum(total_amount), 0) AS total_amount
    FROM ({SILVER_ORDERS}) WHERE {_IS_RECENT} GROUP BY 1"""

RECENT_DAILY_REVENUE = f"""
    SELECT {day('event_timestamp')} AS payment_date, coalesce(sum(amount), 0) AS revenue, count(*) AS payment_count
    FROM ({SILVER_PAYMENTS}) WHERE {_IS_RECENT} AND {IS_PAID} GROUP BY 1"""

LATEST_ORDERS = f"""
    SELECT (row_number() OVER (ORDER BY event_timestamp DESC NULLS LAST, order_id))::INT AS position, *
    FROM ({SILVER_ORDERS}) QUALIFY position <= 10"""

POPULAR_PRODUCTS = f"""
    SELECT (row_number() OVER (ORDER BY total_quantity DESC, product_id))::INT AS position, *
    FROM (SELECT product_id, count(*) AS reservation_count,
                 sum(abs(coalesce(quantity_change, 0)::BIGINT))::BIGINT AS total_quantity
          FROM ({SILVER_INVENTORY}) WHERE inventory_event_type = 'Reserved' GROUP BY 1)
    QUALIFY position <= 10"""

TOP_PRODUCTS_BY_NAME = f"""
    WITH names AS (
        SELECT product_id, first(product_name ORDER BY event_timestamp DESC NULLS LAST) AS product_name
        FROM ({SILVER_PRODUCTS}) WHERE product_name IS NOT NULL GROUP BY 1)
    SELECT (row_number() OVER (ORDER BY quantity_sold DESC, product_name))::INT AS position, *
    FROM (SELECT product_name, sum(abs(coalesce(quantity_change, 0)::BIGINT))::BIGINT AS quantity_sold
          FROM ({SILVER_INVENTORY}) JOIN names USING (product_id) WHERE inventory_event_type = 'Reserved' GROUP BY 1)
    QUALIFY position <= 10"""

LEADERBOARDS = f"""
    SELECT board,
           (row_number() OVER (PARTITION BY board ORDER BY metric DESC NULLS LAST, entity_id NULLS LAST))::INT
               AS position,
           entity_id, metric
    FROM (SELECT 'customers' AS board, customer_id AS entity_id, lifetime_value AS metric FROM ({GOLD_CUSTOMER_METRICS})
          UNION ALL SELECT 'products', product_id, event_count FROM ({GOLD_PRODUCT_PERFORMANCE})
          UNION ALL SELECT 'stock_movers', product_id, transaction_count FROM ({GOLD_INVENTORY_SUMMARY}))
    QUALIFY position <= 20"""

ORDER_PAYMENT_RECONCILIATION = f"""
    SELECT order_id, customer_id, total_amount, count(payment_id) AS attempts,
           coalesce(sum(amount) FILTER (p.{IS_PAID}), 0) AS paid_amount, total_amount - paid_amount AS balance
    FROM (SELECT DISTINCT ON (order_id) * FROM ({SILVER_ORDERS}) ORDER BY event_timestamp DESC NULLS LAST)
    LEFT JOIN (SELECT DISTINCT ON (payment_id) * FROM ({SILVER_PAYMENTS}) ORDER BY event_timestamp DESC NULLS LAST) p
    USING (order_id) GROUP BY 1, 2, 3"""

DAILY_ORDERS_VS_PAYMENTS = f"""
    SELECT report_date, coalesce(orders, 0) AS total_orders, coalesce(ordered, 0) AS order_revenue,
           coalesce(payments, 0) AS payment_count, coalesce(paid, 0) AS paid_amount, order_revenue - paid_amount AS gap
    FROM (SELECT {day('event_timestamp')} AS report_date, count(*) AS orders, sum(total_amount) AS ordered
          FROM ({SILVER_ORDERS}) GROUP BY 1)
    FULL JOIN (SELECT {day('event_timestamp')} AS report_date, count(*) AS payments,
                      sum(amount) FILTER ({IS_PAID}) AS paid
               FROM ({SILVER_PAYMENTS}) GROUP BY 1) USING (report_date)
    WHERE report_date IS NOT NULL"""

PRODUCT_PRICE_AND_STOCK = f"""
    SELECT p.*, transaction_count, total_quantity_change, avg_quantity_after
    FROM ({GOLD_PRODUCT_PERFORMANCE}) p LEFT JOIN ({GOLD_INVENTORY_SUMMARY}) USING (product_id)"""

TOP_DECILE_CUSTOMER_VALUE = f"""
    WITH customers AS (SELECT coalesce(lifetime_value, 0) AS held FROM ({GOLD_CUSTOMER_METRICS})),
    judged AS (
        SELECT held, held >= (SELECT held FROM customers
                              QUALIFY row_number() OVER (ORDER BY held DESC) = ceil(count(*) OVER () / 10)) AS is_top
        FROM customers)
    SELECT count(*) AS total_customers, min(held) FILTER (is_top) AS cut_value,
           count(*) FILTER (is_top) AS top_customers, sum(held) FILTER (is_top) AS top_value,
           top_value::DOUBLE / nullif(sum(held), 0) AS top_share
    FROM judged"""

LTV_HISTOGRAM = f"""
    SELECT bin_start, bin_start + 100 AS bin_end, count(*) AS customer_count
    FROM (SELECT lifetime_value - (lifetime_value % 100 + 100) % 100 AS bin_start
          FROM ({GOLD_CUSTOMER_METRICS}) WHERE lifetime_value IS NOT NULL)
    GROUP BY 1"""

RFM_SCORES = f"""
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM (SELECT customer_id, ({TODAY} - max(sale_date))::INT AS recency_days, count(*) AS frequency,
                 sum(total_amount) AS monetary FROM {_SALES} GROUP BY 1)"""

SALES_KPIS = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {value_expr} AS dimension_value, count(*) AS order_count,
               sum(total_amount) AS total_revenue, sum(total_amount)::DOUBLE / count(*) AS average_order_value
        FROM ({CLEAN_SALES}) {group_by_clause}"""
    for dimension, value_expr, group_by_clause in (
        ("all", "NULL::VARCHAR", ""),
        ("region", "region", "GROUP BY 2"),
        ("payment_method", "payment_method", "GROUP BY 2"),
    )
)

REVENUE_TO_DATE = f"""
    SELECT *, sum(revenue) OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY sale_date) AS revenue_mtd,
           sum(revenue) OVER (PARTITION BY year(sale_date) ORDER BY sale_date) AS revenue_ytd
    FROM (SELECT sale_date, sum(total_amount) AS revenue FROM {_SALES} GROUP BY 1)"""

SALES_ROLLUP_GROWTH = f"""
    WITH periods AS (
        SELECT grain, date_trunc(grain, sale_date)::DATE AS period_start, count(*) AS order_count,
               sum(total_amount) AS revenue
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {_SALES}) GROUP BY 1, 2)
    SELECT this.*, prior.revenue AS prior_revenue,
           coalesce((this.revenue - prior.revenue)::DOUBLE / prior.revenue, 0) AS growth
    FROM periods this LEFT JOIN periods prior
      ON prior.grain = this.grain AND prior.period_start = this.period_start - ('1 ' || this.grain)::INTERVAL"""

REVENUE_ANOMALIES = f"""
    WITH sales AS {_SALES},
    grid AS (
        SELECT region, unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM sales)
                       )::DATE AS sale_date
        FROM (SELECT DISTINCT region FROM sales)),
    daily AS (
        SELECT grid.region, grid.sale_date, coalesce(sum(total_amount), 0) AS revenue
        FROM grid LEFT JOIN sales ON sales.region IS NOT DISTINCT FROM grid.region AND sales.sale_date = grid.sale_date
        GROUP BY 1, 2),
    baselines AS (
        SELECT *, CASE WHEN count(*) OVER before = 28 THEN avg(revenue) OVER before END AS baseline_mean,
               CASE WHEN count(*) OVER before = 28 THEN stddev_samp(revenue) OVER before END AS baseline_stddev
        FROM daily WINDOW before AS (PARTITION BY region ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
    SELECT *, (revenue - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
           coalesce(abs(z_score) > 3, false) AS is_anomaly
    FROM baselines"""

COHORT_RETENTION = f"""
    SELECT *, active_customers / cohort_size AS retention
    FROM (SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
                 count(DISTINCT customer_id) AS active_customers FROM {_SALES} GROUP BY 1, 2)
    JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM {_SALES} GROUP BY 1)
    USING (cohort_month)"""

NEW_VS_RETURNING = f"""
    SELECT month_start, count(*) AS total_orders, sum(total_amount) AS total_revenue,
           total_revenue::DOUBLE / total_orders AS average_order_value, count(DISTINCT customer_id) AS total_customers,
           count(DISTINCT customer_id) FILTER (month_start = cohort_month) AS new_customers,
           total_customers - new_customers AS returning_customers
    FROM {_SALES} GROUP BY 1"""

PERIOD_SUMMARY = f"""
    SELECT count(*) AS total_orders, coalesce(sum(total_amount), 0) AS total_revenue,
           sum(total_amount)::DOUBLE / total_orders AS average_order_value,
           count(DISTINCT customer_id) AS total_customers,
           count(DISTINCT customer_id) FILTER (first_date >= DATE '2026-01-01') AS new_customers,
           total_customers - new_customers AS returning_customers
    FROM {_SALES} WHERE sale_date BETWEEN DATE '2026-01-01' AND {TODAY}"""

DASHBOARD_CHARTS_FROM_GOLD = f"""
    WITH days AS (
        SELECT * FROM ({GOLD_DAILY_ORDERS}) WHERE {day('order_date')} BETWEEN DATE '2026-01-01' AND {TODAY}),
    points(chart, label, series, value) AS (
        SELECT 'revenue_trend', {day('order_date')}::VARCHAR, NULL::VARCHAR, total_revenue FROM days
        UNION ALL SELECT 'order_status', status, NULL, order_count FROM ({GOLD_ORDER_STATUS})
        UNION ALL SELECT 'payment_methods', payment_method, NULL, payment_count FROM ({GOLD_PAYMENT_METRICS})
        UNION ALL SELECT 'customer_value', customer_id, NULL, lifetime_value FROM ({GOLD_CUSTOMER_METRICS})
        UNION ALL SELECT 'categories', category, NULL, product_count FROM ({GOLD_CATEGORY_PERFORMANCE})
                  WHERE category = 'Cookware'
        UNION ALL SELECT 'inventory_movement', product_id, NULL, transaction_count FROM ({GOLD_INVENTORY_SUMMARY})
                  WHERE product_id IN (SELECT product_id FROM ({GOLD_PRODUCT_PERFORMANCE}) WHERE category = 'Cookware')
        UNION ALL SELECT 'payment_volume', {day('payment_date')}::VARCHAR, status, total_amount
                  FROM ({GOLD_DAILY_PAYMENTS}) WHERE payment_date IN (SELECT order_date FROM days))
    SELECT chart, label, series, sum(value) AS value FROM points GROUP BY 1, 2, 3"""
