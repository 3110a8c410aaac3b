WITH loads AS (
    SELECT file_name, min(id) OVER (PARTITION BY file_name) AS first_id FROM file_metadata
),
claims AS (
    SELECT file_name, first_id,
           row(order_number, line_number, orderdate, customer_id, product_code, quantity,
               price_each, order_status, remarks) AS content
    FROM normalized JOIN loads USING (file_name)
),
copies AS (
    SELECT *, row(order_number, line_number, orderdate, customer_id, product_code, quantity,
                  price_each, order_status, remarks) AS content
    FROM stored_normalized
)
SELECT c.* EXCLUDE (content, copy_no), k.file_name
FROM (SELECT *, row_number() OVER (PARTITION BY content) AS copy_no FROM copies) c
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY first_id) AS copy_no FROM claims
) k ON c.content IS NOT DISTINCT FROM k.content AND c.copy_no = k.copy_no
