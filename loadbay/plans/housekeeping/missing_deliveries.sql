WITH days AS (
    SELECT DISTINCT split_part(file_name, '/', 1) AS zone, split_part(file_name, '/', 3) AS sender,
           try_cast(split_part(file_name, '/', 2) AS DATE) AS day
    FROM csv_files
    WHERE regexp_matches(file_name, '^[^/]*/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]*/')
      AND NOT prefix(split_part(file_name, '/', 2), '0000')
)
SELECT zone, sender, day + 1 AS first_missing, next_day - 1 AS last_missing,
       CAST(next_day - day - 1 AS INTEGER) AS missing_days
FROM (SELECT *, lead(day) OVER (PARTITION BY zone, sender ORDER BY day) AS next_day
      FROM days WHERE day IS NOT NULL)
WHERE next_day - day > 1
