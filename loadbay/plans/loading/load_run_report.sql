SELECT split_part(object_key, '/', 1) || '/' AS prefix, object_key AS file_name,
       CASE WHEN v.file_name IS NULL THEN 'skipped'
            WHEN l.file_name IS NOT NULL THEN 'loaded'
            WHEN v.file_name = (SELECT min(file_name) FROM file_verdicts b
                                WHERE b.bad AND b.zone = v.zone) THEN 'failed'
            ELSE 'not_attempted' END AS status,
       coalesce(l.records, 0) AS rows_loaded
FROM landing_objects
LEFT JOIN file_verdicts v ON v.file_name = object_key
LEFT JOIN strictly_loaded l ON l.file_name = object_key
WHERE prefix(object_key, 'data/') OR prefix(object_key, 'export/')
