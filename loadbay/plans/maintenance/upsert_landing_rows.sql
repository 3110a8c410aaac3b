WITH winners AS (
    SELECT order_number, line_number, normalized AS orderdate, customer_id, product_code, quantity,
           price_each, order_status, remarks, file_name
    FROM checked JOIN csv_files USING (file_name)
    WHERE fault IS NULL AND order_number IS NOT NULL AND line_number IS NOT NULL
      AND (prefix(file_name, 'data/') OR prefix(file_name, 'export/'))
    QUALIFY row_number() OVER (PARTITION BY order_number, line_number
                               ORDER BY last_modified DESC, file_name DESC, record_no DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM warehouse_orders ANTI JOIN winners USING (order_number, line_number)
