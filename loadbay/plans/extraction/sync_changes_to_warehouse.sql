SELECT order_number, line_number, CAST(order_date AS VARCHAR) || ' 00:00:00' AS orderdate,
       customer_id, product_code, quantity, price_each, order_status, remarks,
       CASE WHEN order_number NOT IN (SELECT order_number FROM changes) THEN 0
            WHEN updated_at < TIMESTAMP '2025-01-11' THEN 1
            WHEN updated_at < TIMESTAMP '2025-01-21' THEN 2 ELSE 3 END AS run_no
FROM merged_orders JOIN source_order_lines USING (order_number)
