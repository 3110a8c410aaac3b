SELECT order_status, count(DISTINCT order_number) AS order_count,
       CAST(coalesce(sum(CAST(quantity AS DECIMAL(20, 0)) * price_each), 0) AS DECIMAL(38, 2))
           AS amount
FROM merged_orders LEFT JOIN source_order_lines USING (order_number)
GROUP BY order_status
