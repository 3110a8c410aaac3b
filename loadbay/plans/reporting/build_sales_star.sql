WITH facts AS (
    SELECT DISTINCT * EXCLUDE (orderdate), CASE WHEN day < DATE '2024-04-01' THEN 1 ELSE 2 END AS run
    FROM stored
),
customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(run), customer_id) AS customer_key
    FROM facts WHERE customer_id IS NOT NULL GROUP BY customer_id
),
product_keys AS (
    SELECT product_code, row_number() OVER (ORDER BY min(run), product_code) AS product_key
    FROM facts WHERE product_code IS NOT NULL GROUP BY product_code
)
SELECT order_number, line_number, day AS order_day, coalesce(customer_key, 0) AS customer_key,
       customer_id, country, coalesce(product_key, 0) AS product_key, product_code, product_line,
       quantity, amount
FROM facts
LEFT JOIN customer_keys USING (customer_id) LEFT JOIN source_customers USING (customer_id)
LEFT JOIN product_keys USING (product_code) LEFT JOIN source_products USING (product_code)
