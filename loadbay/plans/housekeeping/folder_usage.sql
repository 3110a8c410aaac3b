WITH ancestors AS (
    SELECT *, unnest([substr(object_key, 1, i) FOR i IN range(length(object_key) + 1)
                      IF i = 0 OR substr(object_key, i, 1) = '/']) AS folder
    FROM landing_objects
)
SELECT folder, CAST(length(folder) - length(replace(folder, '/', '')) AS INTEGER) AS depth,
       count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (suffix(object_key, '.csv')) AS csv_files,
       count(*) FILTER (suffix(object_key, '.csv') AND size_bytes < 4096) AS small_csv_files,
       max(last_modified) AS newest
FROM ancestors GROUP BY folder
