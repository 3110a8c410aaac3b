SELECT day AS order_day, count(*) AS row_count, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM (SELECT DISTINCT order_number, line_number, normalized, customer_id, product_code, quantity,
                      price_each, order_status, remarks, day, amount
      FROM judged_records
      WHERE sound AND day IS NOT NULL
        AND (prefix(file_name, 'data/') OR prefix(file_name, 'export/')))
GROUP BY day
