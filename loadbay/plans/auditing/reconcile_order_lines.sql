WITH compared AS (
    SELECT order_number, line_number, count(s.line_number) > 0 AS in_source,
           count(w.line_number) AS warehouse_rows,
           concat_ws(',',
               CASE WHEN bool_or(w.day IS DISTINCT FROM s.order_date) THEN 'orderdate' END,
               CASE WHEN bool_or(w.customer_id IS DISTINCT FROM s.customer_id)
                    THEN 'customer_id' END,
               CASE WHEN bool_or(w.product_code IS DISTINCT FROM s.product_code)
                    THEN 'product_code' END,
               CASE WHEN bool_or(w.quantity IS DISTINCT FROM s.quantity) THEN 'quantity' END,
               CASE WHEN bool_or(w.price_each IS DISTINCT FROM s.price_each) THEN 'price_each' END,
               CASE WHEN bool_or(w.order_status IS DISTINCT FROM s.order_status)
                    THEN 'order_status' END,
               CASE WHEN bool_or(w.remarks IS DISTINCT FROM s.remarks) THEN 'remarks' END
           ) AS differing
    FROM sales s
    FULL JOIN (SELECT * FROM stored WHERE order_number IS NOT NULL AND line_number IS NOT NULL) w
        USING (order_number, line_number)
    GROUP BY ALL
)
SELECT order_number, line_number,
       CASE WHEN warehouse_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'surplus'
            WHEN differing <> '' THEN 'different' WHEN warehouse_rows > 1 THEN 'repeated'
       END AS finding,
       warehouse_rows, CASE WHEN finding = 'different' THEN differing END AS differing_columns
FROM compared WHERE finding IS NOT NULL
