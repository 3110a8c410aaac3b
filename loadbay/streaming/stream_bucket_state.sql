SELECT object_key, size_bytes, event_time AS last_modified,
       count(*) FILTER (event_type <> 'delete') OVER (PARTITION BY object_key) AS writes
FROM (SELECT DISTINCT * FROM bucket_events WHERE event_type IN ('put', 'copy', 'delete'))
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, event_id DESC) = 1
    AND event_type <> 'delete'
