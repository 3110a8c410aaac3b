SELECT order_number,
       CASE WHEN updated_at >= TIMESTAMP '2024-10-01' THEN 3
            WHEN updated_at >= TIMESTAMP '2024-07-01' THEN 2 ELSE 1 END AS run_no,
       customer_id, order_date, order_status, remarks, updated_at
FROM source_orders
WHERE updated_at IS NULL OR updated_at < TIMESTAMP '2025-01-01'
