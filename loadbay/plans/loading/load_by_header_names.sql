WITH taken AS (
    SELECT file_name, record_no, [fields[list_position(names, c)] FOR c IN expected] AS v
    FROM data_records JOIN headers USING (file_name), order_columns
    WHERE len(fields) = len(names) AND list_has_all(names, ['order_number', 'line_number'])
)
SELECT file_name, record_no, n.as_bigint AS order_number, l.as_int AS line_number,
       d.normalized AS orderdate, c.as_bigint AS customer_id, v[5] AS product_code,
       q.as_int AS quantity, p.as_price AS price_each, v[8] AS order_status, v[9] AS remarks
FROM taken
LEFT JOIN readings n ON n.text = v[1]
LEFT JOIN readings l ON l.text = v[2]
LEFT JOIN readings d ON d.text = v[3]
LEFT JOIN readings c ON c.text = v[4]
LEFT JOIN readings q ON q.text = v[6]
LEFT JOIN readings p ON p.text = v[7]
WHERE (v[1] IS NULL) = (n.as_bigint IS NULL) AND (v[2] IS NULL) = (l.as_int IS NULL)
  AND (v[4] IS NULL) = (c.as_bigint IS NULL) AND (v[6] IS NULL) = (q.as_int IS NULL)
  AND (v[7] IS NULL) = (p.as_price IS NULL)
