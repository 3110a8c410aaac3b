SELECT order_number, line_number, orderdate, day AS order_day, order_month,
       CAST(amount AS DECIMAL(38, 2)) AS amount
FROM stored WHERE orderdate <> ''
