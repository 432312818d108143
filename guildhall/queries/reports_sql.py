"""DuckDB reference SQL for the queries in `reports`."""

from __future__ import annotations

PERIOD = "strftime(order_created_date, '%Y-%m')"
COMPLETION_DAYS = "CASE WHEN order_status = 'done' THEN order_completion_date - order_created_date END"


def _order_lines_sql(
    orders: str, customers: str, products: str, period: str = PERIOD
) -> str:
    return f"""
        SELECT o.*, {period} AS report_period, {COMPLETION_DAYS} AS days,
               p.product_id IS NOT NULL AS product_known, product_type, product_price,
               (DATE '2024-01-01' - customer_birthday) / 365.25::DOUBLE AS age
        FROM {orders} o
        LEFT JOIN {products} p ON p.product_id = o.product_id
        LEFT JOIN {customers} c ON c.customer_id = o.customer_id
        WHERE order_created_date IS NOT NULL
    """


def _most_frequent_value_sql(group_key: str, value_column: str, condition: str) -> str:
    return f"""
        SELECT {group_key}, report_period, {value_column} AS commonest FROM lines WHERE {condition}
        GROUP BY {group_key}, report_period, {value_column}
        QUALIFY row_number() OVER (
            PARTITION BY {group_key}, report_period ORDER BY count(*) DESC, {value_column} NULLS LAST
        ) = 1
    """


def craftsman_report_sql(
    craftsmen: str = "d_craftsmen",
    customers: str = "d_customers",
    products: str = "d_products",
    orders: str = "f_orders",
    period: str = PERIOD,
) -> str:
    return f"""
    WITH lines AS ({_order_lines_sql(orders, customers, products, period)}),
    categories AS ({_most_frequent_value_sql("craftsman_id", "product_type", "product_known")})
    SELECT craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
           sum(product_price)::DOUBLE * 0.9 AS craftsman_money,
           sum(product_price)::DOUBLE * 0.1 AS platform_money,
           count(*) AS count_order,
           avg(product_price) AS avg_price_order,
           avg(age) AS avg_age_customer,
           median(days::DOUBLE) AS median_time_order_completed,
           commonest AS top_product_category,
           count(*) FILTER (order_status = 'created') AS count_order_created,
           count(*) FILTER (order_status = 'in_progress') AS count_order_in_progress,
           count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (order_status = 'done') AS count_order_done,
           count(*) FILTER (order_status IS DISTINCT FROM 'done') AS count_order_not_done,
           report_period
    FROM lines JOIN {craftsmen} USING (craftsman_id) LEFT JOIN categories USING (craftsman_id, report_period)
    GROUP BY ALL
    """


CRAFTSMAN_REPORT = craftsman_report_sql()
QUARTERLY_REPORT = craftsman_report_sql(
    period="strftime(order_created_date, '%Y-Q') || quarter(order_created_date)"
)

LEGACY_REPORT = f"""
WITH lines AS ({_order_lines_sql("f_orders", "d_customers", "d_products")}),
measures AS (
    SELECT craftsman_id, report_period,
           sum(product_price)::DOUBLE AS sales, count(*) AS count_order, avg(product_price) AS avg_price_order,
           avg(age) AS avg_age_customer, avg(days) AS mean_days, list(DISTINCT order_status) AS statuses
    FROM lines GROUP BY ALL
), categories AS (
    SELECT craftsman_id, report_period, product_type FROM lines WHERE product_known
    GROUP BY craftsman_id, report_period, product_type
    QUALIFY rank() OVER (PARTITION BY craftsman_id, report_period ORDER BY count(*) DESC) = 1
)
SELECT craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
       sales * 0.9 AS craftsman_money, sales * 0.1 AS platform_money, count_order, avg_price_order,
       avg_age_customer, mean_days AS median_time_order_completed, product_type AS top_product_category,
       list_contains(statuses, 'created')::BIGINT AS count_order_created,
       list_contains(statuses, 'in_progress')::BIGINT AS count_order_in_progress,
       list_contains(statuses, 'delivery')::BIGINT AS count_order_delivery,
       list_contains(statuses, 'done')::BIGINT AS count_order_done,
       list_contains(statuses, 'not_done')::BIGINT AS count_order_not_done,
       report_period
FROM (SELECT craftsman_id, {PERIOD} AS report_period FROM f_orders)
JOIN d_craftsmen USING (craftsman_id)
LEFT JOIN measures USING (craftsman_id, report_period)
LEFT JOIN categories USING (craftsman_id, report_period)
"""

CUSTOMER_REPORT = f"""
WITH lines AS ({_order_lines_sql("f_orders", "d_customers", "d_products")}),
categories AS ({_most_frequent_value_sql("customer_id", "product_type", "product_known")}),
favourites AS ({_most_frequent_value_sql("customer_id", "craftsman_id", "craftsman_id IS NOT NULL")})
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email,
       sum(product_price)::DOUBLE AS customer_money,
       sum(product_price)::DOUBLE * 0.1 AS platform_money,
       count(*) AS count_order,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       avg(product_price) AS avg_price_order,
       median(days::DOUBLE) AS median_time_order_completed,
       categories.commonest AS top_product_category,
       favourites.commonest AS top_craftsman_id,
       report_period
FROM lines JOIN d_customers USING (customer_id)
LEFT JOIN categories USING (customer_id, report_period)
LEFT JOIN favourites USING (customer_id, report_period)
GROUP BY ALL
"""
