WITH RECURSIVE parents AS (
    SELECT c.event_id, w.event_id AS parent
    FROM uploads c JOIN uploads w ON w.object_key = c.source_key
    WHERE c.event_type = 'copy'
      AND (w.event_time < c.event_time OR w.event_time = c.event_time AND w.event_id < c.event_id)
    QUALIFY row_number() OVER (
        PARTITION BY c.event_id ORDER BY w.event_time DESC, w.event_id DESC) = 1
),
trails AS (
    SELECT event_id, event_id AS origin, 0 AS hops FROM uploads
    WHERE event_id NOT IN (SELECT event_id FROM parents)
    UNION ALL
    SELECT p.event_id, origin, hops + 1 FROM trails t JOIN parents p ON p.parent = t.event_id
)
SELECT t.event_id, w.object_key, origin AS origin_event_id, o.object_key AS origin_key, hops,
       o.event_type = 'put' AS complete
FROM trails t JOIN uploads w ON w.event_id = t.event_id JOIN uploads o ON o.event_id = origin
