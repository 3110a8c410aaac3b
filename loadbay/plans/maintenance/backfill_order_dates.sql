SELECT order_number, line_number, normalized AS orderdate, customer_id, product_code, quantity,
       price_each, order_status, remarks,
       coalesce(stored.orderdate <> '' AND day IS NULL, false) AS bad_date
FROM stored
