SELECT event_id, object_key, id AS ledger_id,
       (epoch_us(load_timestamp) - epoch_us(event_time)) // 1000000 AS wait_seconds,
       id IS NULL AS overdue
FROM uploads
LEFT JOIN file_metadata ON file_name = object_key
    AND load_timestamp BETWEEN event_time AND event_time + INTERVAL 24 HOUR
WHERE suffix(object_key, '.csv') AND (prefix(object_key, 'data/') OR prefix(object_key, 'export/'))
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_timestamp, id) = 1
