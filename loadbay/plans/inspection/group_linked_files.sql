WITH RECURSIVE links AS (
    SELECT DISTINCT a.file_name, b.file_name AS other
    FROM delivered a JOIN delivered b USING (order_number, line_number)
),
reachable AS (
    SELECT file_name, file_name AS other FROM csv_files
    UNION
    SELECT r.file_name, l.other FROM reachable r JOIN links l ON l.file_name = r.other
)
SELECT file_name, min(other) AS group_name, count(*) AS group_size FROM reachable GROUP BY file_name
