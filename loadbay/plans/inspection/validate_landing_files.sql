SELECT file_name, count(record_no) AS data_records,
       count(*) FILTER (fault = 'broken_quoting') AS broken_quoting,
       count(*) FILTER (fault = 'wrong_width') AS wrong_width,
       count(*) FILTER (fault = 'bad_value') AS bad_value,
       count(*) FILTER (fault = 'bad_date') AS bad_date,
       min(record_no) FILTER (fault IS NOT NULL) AS first_bad_record,
       count(fault) = 0 AND length(file_name) <= 255 AS loadable
FROM csv_files LEFT JOIN checked USING (file_name)
GROUP BY file_name
