WITH entries AS (
    SELECT dense_rank() OVER (ORDER BY zone) AS load_no,
           row_number() OVER (ORDER BY file_name) AS id, file_name
    FROM strictly_loaded WHERE zone IN ('data/', 'export/')
)
SELECT * EXCLUDE (record_no)
FROM entries
JOIN (
    FROM delivered WHERE prefix(file_name, 'data/')
    UNION ALL
    FROM normalized WHERE prefix(file_name, 'export/')
) USING (file_name)
