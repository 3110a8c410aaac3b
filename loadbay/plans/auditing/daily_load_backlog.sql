WITH files AS (
    SELECT size_bytes, CAST(last_modified AS DATE) AS came,
           (SELECT CAST(min(load_timestamp) AS DATE) FROM file_metadata m
            WHERE m.file_name = f.file_name AND load_timestamp >= last_modified) AS done
    FROM csv_files f WHERE prefix(file_name, 'data/') OR prefix(file_name, 'export/')
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(came), max(coalesce(done, came)), INTERVAL 1 DAY))
                AS DATE) AS calendar_day
    FROM files
)
SELECT calendar_day, count(*) FILTER (came = calendar_day) AS arrived,
       count(*) FILTER (done = calendar_day) AS loaded,
       count(*) FILTER (done IS NULL OR done > calendar_day) AS backlog_files,
       CAST(coalesce(sum(size_bytes) FILTER (done IS NULL OR done > calendar_day), 0) AS BIGINT)
           AS backlog_bytes
FROM calendar JOIN files ON came <= calendar_day
GROUP BY calendar_day
