WITH contents AS (
    SELECT file_name, list(record_text ORDER BY record_no) AS texts FROM data_records GROUP BY ALL
)
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY texts ORDER BY last_modified, file_name)
           AS original,
       count(*) OVER (PARTITION BY texts) AS group_size, len(texts) AS data_records
FROM contents JOIN csv_files USING (file_name)
QUALIFY group_size > 1
