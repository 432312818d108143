"""DuckDB reference SQL for the queries in `measures`."""

from __future__ import annotations

from guildhall.queries.reports_sql import COMPLETION_DAYS, PERIOD

_CRAFTSMAN_MONTH = f"craftsman_id, {PERIOD} AS report_period"
_HAS_CRAFTSMAN_AND_DATE = "craftsman_id IS NOT NULL AND order_created_date IS NOT NULL"

MONTHLY_MONEY = f"""
SELECT {_CRAFTSMAN_MONTH}, sum(product_price)::DECIMAL(22, 2) AS sales,
       sum(product_price * 0.9)::DECIMAL(24, 3) AS craftsman_money,
       sum(product_price * 0.1)::DECIMAL(24, 3) AS platform_money
FROM f_orders JOIN d_products USING (product_id) WHERE {_HAS_CRAFTSMAN_AND_DATE} GROUP BY ALL
"""

MONTHLY_STATUS_COUNTS = f"""
SELECT {_CRAFTSMAN_MONTH}, count(DISTINCT order_id) AS count_order,
       count(DISTINCT order_id) FILTER (order_status = 'created') AS count_order_created,
       count(DISTINCT order_id) FILTER (order_status = 'in_progress') AS count_order_in_progress,
       count(DISTINCT order_id) FILTER (order_status = 'delivery') AS count_order_delivery,
       count(DISTINCT order_id) FILTER (order_status = 'done') AS count_order_done,
       count(DISTINCT order_id) FILTER (order_status IS DISTINCT FROM 'done') AS count_order_not_done
FROM src2_orders WHERE {_HAS_CRAFTSMAN_AND_DATE} AND order_id IS NOT NULL GROUP BY ALL
"""

MONTHLY_COMPLETION_DAYS = f"""
SELECT {_CRAFTSMAN_MONTH}, count(*) AS done_orders, median(days::DOUBLE) AS median_days, avg(days) AS avg_days
FROM (SELECT *, {COMPLETION_DAYS} AS days FROM f_orders) WHERE {_HAS_CRAFTSMAN_AND_DATE} AND days IS NOT NULL GROUP BY ALL
"""

MONTHLY_ORDER_PRICE = f"""
WITH lines AS (
    SELECT {_CRAFTSMAN_MONTH}, order_id, product_id, max(product_price) AS price FROM src1_wide
    WHERE {_HAS_CRAFTSMAN_AND_DATE} AND order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT craftsman_id, report_period, count(DISTINCT order_id) AS count_order, count(*) AS line_count,
       sum(price)::DOUBLE / count(DISTINCT order_id) FILTER (price IS NOT NULL) AS avg_price_order
FROM lines GROUP BY ALL
"""

MONTHLY_CUSTOMER_AGE = f"""
SELECT {_CRAFTSMAN_MONTH}, avg((DATE '2024-01-01' - customer_birthday) / 365.25::DOUBLE) AS avg_age_customer,
       count(DISTINCT customer_id) AS customer_count
FROM f_orders JOIN d_customers USING (customer_id) WHERE {_HAS_CRAFTSMAN_AND_DATE} GROUP BY ALL
"""

MONTHLY_TOP_CATEGORIES = f"""
SELECT * FROM (
    SELECT {_CRAFTSMAN_MONTH}, product_type, count(*) AS category_count
    FROM f_orders JOIN d_products USING (product_id) WHERE {_HAS_CRAFTSMAN_AND_DATE} GROUP BY ALL
) QUALIFY rank() OVER (PARTITION BY craftsman_id, report_period ORDER BY category_count DESC) = 1
"""

CATEGORY_SALES_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS total_level, {period} AS report_period, {category} AS product_type,
           count(*) AS count_order, count(DISTINCT craftsman_id) AS craftsman_count,
           count(DISTINCT customer_id) AS customer_count, sum(product_price)::DECIMAL(22, 2) AS sales
    FROM f_orders JOIN d_products USING (product_id) WHERE order_created_date IS NOT NULL
    GROUP BY ALL HAVING count(*) > 0
    """
    for level, period, category in (
        ("month_category", PERIOD, "product_type"),
        ("month", PERIOD, "NULL"),
        ("category", "NULL", "product_type"),
        ("all", "NULL", "NULL"),
    )
)

TOP_CRAFTSMEN = f"""
SELECT report_period,
       (row_number() OVER (PARTITION BY report_period ORDER BY sales DESC, craftsman_id))::INTEGER AS sales_rank,
       craftsman_id, craftsman_name, sales,
       sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY report_period), 0)::DOUBLE AS sales_share
FROM (
    SELECT {_CRAFTSMAN_MONTH}, craftsman_name, sum(product_price)::DECIMAL(22, 2) AS sales
    FROM f_orders JOIN d_craftsmen USING (craftsman_id) JOIN d_products USING (product_id)
    WHERE {_HAS_CRAFTSMAN_AND_DATE} AND product_price IS NOT NULL GROUP BY ALL
) QUALIFY sales_rank <= 10
"""

MONTH_CALENDAR = """
WITH active AS (
    SELECT craftsman_id, date_trunc('month', order_created_date)::TIMESTAMP AS first_day,
           count(*) AS orders, sum(product_price) AS total
    FROM f_orders JOIN d_craftsmen USING (craftsman_id) LEFT JOIN d_products USING (product_id)
    WHERE order_created_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT craftsman_id, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM active GROUP BY craftsman_id
)
SELECT craftsman_id, strftime(first_day, '%Y-%m') AS report_period, coalesce(orders, 0) AS count_order,
       coalesce(total, 0)::DECIMAL(22, 2) AS sales,
       (sum(sales) OVER series)::DECIMAL(22, 2) AS running_sales,
       (sales - lag(sales) OVER series)::DECIMAL(22, 2) AS sales_change
FROM calendar LEFT JOIN active USING (craftsman_id, first_day)
WINDOW series AS (PARTITION BY craftsman_id ORDER BY first_day)
"""

OPEN_ORDER_BACKLOG = """
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(order_created_date)), max(order_created_date), INTERVAL 1 MONTH
    ))) AS month_end FROM f_orders
), orders AS (
    SELECT order_id, order_created_date, product_price,
           CASE WHEN order_status = 'done' THEN coalesce(order_completion_date, order_created_date)
                ELSE DATE 'infinity' END AS finished
    FROM f_orders LEFT JOIN d_products USING (product_id)
)
SELECT strftime(month_end, '%Y-%m') AS report_period, count(order_id) AS open_orders,
       coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS open_sales,
       avg(month_end - order_created_date) AS avg_age_days
FROM month_ends LEFT JOIN orders ON order_created_date <= month_end AND finished > month_end
GROUP BY month_end
"""

CUSTOMER_COHORTS = f"""
WITH orders AS (
    SELECT *, min(order_created_date) OVER (PARTITION BY customer_id) AS first_order
    FROM f_orders LEFT JOIN d_products USING (product_id)
    WHERE customer_id IS NOT NULL AND order_created_date IS NOT NULL
), cohorts AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort_period, count(DISTINCT customer_id) AS members
    FROM orders GROUP BY ALL
)
SELECT cohort_period, {PERIOD} AS report_period,
       date_diff('month', date_trunc('month', first_order), date_trunc('month', order_created_date))::INTEGER
           AS months_since_first,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT customer_id) / any_value(members) AS retention,
       count(*) AS count_order, coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS sales
FROM orders JOIN cohorts ON cohort_period = strftime(first_order, '%Y-%m')
GROUP BY ALL
"""

SALES_AT_ORDER_PRICE = f"""
WITH states AS (
    SELECT product_id, load_dttm AS since, product_price AS historic
    FROM (SELECT *, 1 AS stored FROM d_products UNION ALL BY NAME SELECT *, 0 AS stored FROM product_extracts)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, load_dttm
        ORDER BY stored DESC, product_name DESC, product_description DESC, product_type DESC, product_price DESC
    ) = 1
), spans AS (
    SELECT *, row_number() OVER history = 1 AS earliest, lead(since) OVER history AS until
    FROM states WINDOW history AS (PARTITION BY product_id ORDER BY since)
)
SELECT craftsman_id, {PERIOD} AS report_period, count(*) AS count_order,
       count(*) FILTER (historic IS DISTINCT FROM product_price) AS repriced_orders,
       coalesce(sum(historic), 0)::DECIMAL(22, 2) AS historic_sales,
       coalesce(sum(product_price), 0)::DECIMAL(22, 2) AS current_sales,
       (0.9 * (historic_sales - current_sales))::DECIMAL(24, 3) AS craftsman_correction
FROM f_orders JOIN d_products USING (product_id) JOIN spans USING (product_id)
WHERE craftsman_id IS NOT NULL AND order_created_date IS NOT NULL
  AND (earliest OR since <= order_created_date) AND (until IS NULL OR order_created_date < until)
GROUP BY 1, 2
"""
