SELECT file_name, order_number, line_number, normalized AS orderdate, customer_id, product_code,
       quantity, price_each, order_status, remarks
FROM checked
WHERE length(file_name) <= 255
QUALIFY fault IS NULL
    AND 20 * count(fault) OVER (PARTITION BY file_name) <= count(*) OVER (PARTITION BY file_name)
