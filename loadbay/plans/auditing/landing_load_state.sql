WITH names AS (
    SELECT file_name FROM file_metadata
    UNION
    SELECT file_name FROM csv_files WHERE prefix(file_name, 'data/') OR prefix(file_name, 'export/')
)
SELECT file_name,
       CASE WHEN object_key IS NULL THEN 'gone' WHEN count(id) = 0 THEN 'pending'
            WHEN last_modified > max(load_timestamp) THEN 'changed' ELSE 'loaded' END AS state,
       count(id) AS loads, max(load_timestamp) AS last_loaded, size_bytes
FROM names
LEFT JOIN file_metadata USING (file_name)
LEFT JOIN landing_objects ON object_key = file_name
GROUP BY file_name, object_key, last_modified, size_bytes
