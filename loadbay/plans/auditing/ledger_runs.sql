WITH flagged AS (
    SELECT *,
           coalesce(load_timestamp > lag(load_timestamp) OVER (ORDER BY load_timestamp, id)
                                     + INTERVAL 30 MINUTE, true) AS opens,
           row_number() OVER (PARTITION BY file_name ORDER BY load_timestamp, id) > 1 AS is_reload
    FROM file_metadata WHERE load_timestamp IS NOT NULL
)
SELECT run_no, min(load_timestamp) AS started_at, max(load_timestamp) AS ended_at,
       count(*) AS loads, count(DISTINCT file_name) AS files, count(*) FILTER (is_reload) AS reloads,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY load_timestamp, id) AS run_no FROM flagged)
LEFT JOIN landing_objects ON object_key = file_name
GROUP BY run_no
