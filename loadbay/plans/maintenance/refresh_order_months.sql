SELECT * EXCLUDE (day, normalized, amount) FROM stored
WHERE order_month IS NULL OR order_month NOT IN ('2024-03', '2024-04', '2024-09')
UNION ALL
SELECT * EXCLUDE (order_date, amount)
         REPLACE (CAST(order_date AS VARCHAR) || ' 00:00:00' AS orderdate),
       strftime(order_date, '%Y-%m')
FROM sales WHERE strftime(order_date, '%Y-%m') IN ('2024-03', '2024-04', '2024-09')
