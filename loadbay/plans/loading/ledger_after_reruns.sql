SELECT * FROM file_metadata
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM file_metadata)
           + row_number() OVER (ORDER BY night, file_name),
       file_name, night
FROM (SELECT file_name,
             unnest([TIMESTAMP '2025-02-01 02:00:00', TIMESTAMP '2025-02-02 02:00:00']) AS night
      FROM strictly_loaded WHERE zone = 'data/')
