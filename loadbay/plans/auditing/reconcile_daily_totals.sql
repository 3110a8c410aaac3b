WITH stages AS (
    SELECT order_date AS order_day, 1 AS stage, amount FROM sales
    UNION ALL
    SELECT day, 2, amount FROM checked
    WHERE sound AND (prefix(file_name, 'data/') OR prefix(file_name, 'export/'))
    UNION ALL
    SELECT day, 3, amount FROM stored
)
SELECT *, source_rows = landing_rows AND source_rows = warehouse_rows
          AND source_amount = landing_amount AND source_amount = warehouse_amount AS balanced
FROM (SELECT order_day,
             count(*) FILTER (stage = 1) AS source_rows,
             coalesce(sum(amount) FILTER (stage = 1), 0) AS source_amount,
             count(*) FILTER (stage = 2) AS landing_rows,
             coalesce(sum(amount) FILTER (stage = 2), 0) AS landing_amount,
             count(*) FILTER (stage = 3) AS warehouse_rows,
             coalesce(sum(amount) FILTER (stage = 3), 0) AS warehouse_amount
      FROM stages GROUP BY order_day)
