WITH stretches AS (
    SELECT *, count(*) FILTER (bad) OVER (PARTITION BY zone ORDER BY file_name) AS stretch
    FROM file_verdicts WHERE zone IN ('data/', 'export/')
),
first_faults AS (
    SELECT * FROM checked
    WHERE length(file_name) <= 255 AND (NOT sound OR fault = 'bad_date' AND prefix(file_name, 'export/'))
    QUALIFY record_no = min(record_no) OVER (PARTITION BY file_name)
)
SELECT zone AS prefix, file_name, coalesce(fault, 'name_too_long') AS reason, record_no,
       CASE fault WHEN 'bad_value' THEN misfit WHEN 'bad_date' THEN 'orderdate' END AS column_name,
       record_text, stretch = 1 AS stopped_run,
       count(*) OVER (PARTITION BY zone, stretch) - 1 AS blocked_files
FROM stretches LEFT JOIN first_faults USING (file_name)
QUALIFY bad
