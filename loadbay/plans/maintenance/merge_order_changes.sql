SELECT * FROM merged_orders
