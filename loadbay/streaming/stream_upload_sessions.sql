WITH flagged AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (
                  PARTITION BY zone, sender ORDER BY event_time, event_id) + INTERVAL 30 MINUTE,
              true) AS opens
    FROM (SELECT *, split_part(object_key, '/', 1) AS zone, split_part(object_key, '/', 3) AS sender
          FROM uploads WHERE suffix(object_key, '.csv') AND len(string_split(object_key, '/')) > 3)
)
SELECT zone, sender, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS uploads, CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS total_bytes
FROM (SELECT *, count(*) FILTER (opens) OVER (
          PARTITION BY zone, sender ORDER BY event_time, event_id) AS session_no FROM flagged)
GROUP BY zone, sender, session_no
