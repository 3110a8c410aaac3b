SELECT order_number, line_number, coalesce(nullif(country, ''), 'unknown') AS country, order_date,
       customer_name, product_line, CAST(amount AS DECIMAL(38, 2)) AS amount
FROM sales
LEFT JOIN source_customers USING (customer_id)
LEFT JOIN source_products USING (product_code)
