SELECT split_part(object_key, '/', 1) AS zone, date_trunc('hour', event_time) AS hour_start,
       count(*) AS uploads, CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS total_bytes,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_uploads
FROM uploads GROUP BY ALL
