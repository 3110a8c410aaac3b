SELECT CASE grouping(order_month, product_line) WHEN 0 THEN 'month_line' WHEN 1 THEN 'month'
            ELSE 'total' END AS grain,
       order_month, product_line, count(*) AS row_count,
       count(DISTINCT order_number) AS order_count,
       CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM (SELECT DISTINCT * EXCLUDE (orderdate) FROM stored)
LEFT JOIN source_products USING (product_code)
GROUP BY ROLLUP (order_month, product_line)
HAVING count(*) > 0
