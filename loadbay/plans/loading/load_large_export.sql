SELECT * EXCLUDE (order_date, amount) FROM sales
