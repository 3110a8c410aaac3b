SELECT column_name, missing_value, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM (
    SELECT 'order_number' AS column_name, CAST(order_number AS VARCHAR) AS missing_value, amount
    FROM stored ANTI JOIN source_orders USING (order_number)
    UNION ALL
    SELECT 'customer_id', CAST(customer_id AS VARCHAR), amount
    FROM stored ANTI JOIN source_customers USING (customer_id)
    UNION ALL
    SELECT 'product_code', product_code, amount
    FROM stored ANTI JOIN source_products USING (product_code)
)
WHERE missing_value IS NOT NULL
GROUP BY column_name, missing_value
