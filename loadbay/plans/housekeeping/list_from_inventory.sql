SELECT object_key AS file_name, size_bytes, last_modified,
       CASE WHEN event_id IS NULL THEN 'inventory' ELSE 'notification' END AS known_from
FROM (
    FROM landing_objects
    UNION ALL BY NAME
    SELECT object_key, size_bytes, event_time AS last_modified, event_id, event_type
    FROM bucket_events WHERE event_type IN ('put', 'copy', 'delete')
)
QUALIFY event_type IS DISTINCT FROM 'delete'
    AND row_number() OVER (
        PARTITION BY object_key ORDER BY last_modified DESC, event_id DESC NULLS LAST
    ) = 1
