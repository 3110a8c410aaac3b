WITH states AS (
    SELECT order_number, NULL AS change_id, updated_at AS valid_from, order_status,
           false AS is_deleted
    FROM source_orders
    UNION ALL
    SELECT order_number, change_id, changed_at,
           CASE WHEN change_type <> 'delete' THEN order_status END, change_type = 'delete'
    FROM changes
),
versions AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY order_number ORDER BY change_id NULLS FIRST)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER history
         OR order_status IS DISTINCT FROM lag(order_status) OVER history
)
SELECT order_number, CAST(row_number() OVER history AS INTEGER) AS version_no, order_status,
       is_deleted, valid_from, lead(valid_from) OVER history AS valid_to,
       lead(is_deleted) OVER history IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY order_number ORDER BY change_id NULLS FIRST)
