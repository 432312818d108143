"""Reference DuckDB SQL for the only query in `estimates` with an exact result."""

BESTSELLING_PRODUCTS = """
SELECT product_id, product_name, product_type, count(*) AS approx_orders
FROM f_orders LEFT JOIN d_products USING (product_id) WHERE product_id IS NOT NULL
GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(product_id) FROM f_orders)
"""
