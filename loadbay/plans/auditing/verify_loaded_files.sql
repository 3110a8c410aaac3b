WITH looked_up AS (
    SELECT file_name, record_no, w.present IS NOT NULL AS found
    FROM normalized n
    LEFT JOIN (SELECT DISTINCT s AS present FROM stored_normalized s) w
        ON w.present IS NOT DISTINCT FROM struct_pack(
            order_number, line_number, orderdate, customer_id, product_code, quantity, price_each,
            order_status, remarks)
)
SELECT file_name, count(record_no) AS sound_records, count(*) FILTER (found) AS found_records,
       CASE WHEN sound_records = found_records THEN 'complete'
            WHEN found_records = 0 THEN 'absent' ELSE 'partial' END AS verdict,
       min(record_no) FILTER (NOT found) AS first_missing_record
FROM csv_files LEFT JOIN looked_up USING (file_name)
WHERE file_name IN (SELECT file_name FROM file_metadata)
GROUP BY file_name
