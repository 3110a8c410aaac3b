WITH cells AS (
    SELECT unnest(expected) AS column_name,
           unnest([CAST(order_number AS VARCHAR), CAST(line_number AS VARCHAR), orderdate,
                   CAST(customer_id AS VARCHAR), product_code, CAST(quantity AS VARCHAR),
                   CAST(price_each AS VARCHAR), order_status, remarks]) AS cell
    FROM warehouse_orders, order_columns
),
names AS (
    SELECT column_name,
           column_name IN ('orderdate', 'product_code', 'order_status', 'remarks') AS is_text
    FROM (SELECT unnest(expected) AS column_name FROM order_columns)
)
SELECT column_name, count(c.column_name) AS row_count, count(c.column_name) - count(cell) AS nulls,
       count(*) FILTER (cell = '') AS empties, count(DISTINCT cell) AS distinct_values,
       CASE WHEN is_text THEN min(cell)
            ELSE arg_min(cell, try_cast(cell AS DECIMAL(38, 2))) END AS min_value,
       CASE WHEN is_text THEN max(cell)
            ELSE arg_max(cell, try_cast(cell AS DECIMAL(38, 2))) END AS max_value,
       CASE WHEN is_text THEN CAST(max(length(cell)) AS INTEGER) END AS max_length
FROM names LEFT JOIN cells c USING (column_name)
GROUP BY column_name, is_text
