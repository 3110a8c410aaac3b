WITH looked_up AS (
    SELECT file_name, record_no, w.present IS NOT NULL AS found
    FROM normalized n
    LEFT JOIN (SELECT DISTINCT s AS present FROM stored_normalized s) w
        ON w.present IS NOT DISTINCT FROM struct_pack(
            order_number, line_number, orderdate, customer_id, product_code, quantity, price_each,
            order_status, remarks)
    WHERE (starts_with(file_name, 'data/') OR starts_with(file_name, 'export/'))
      AND file_name NOT IN (SELECT file_name FROM file_metadata)
)
SELECT file_name, count(*) AS sound_records, count(*) FILTER (found) AS found_records,
       if(bool_and(found), 'complete', 'partial') AS verdict,
       min(record_no) FILTER (NOT found) AS first_missing_record
FROM looked_up
GROUP BY file_name
HAVING bool_or(found)
