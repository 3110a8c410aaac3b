SELECT bundle_no, file_name, count(*) AS records, min(record_no) AS first_record,
       max(record_no) AS last_record
FROM (SELECT *, (row_number() OVER (ORDER BY file_name, record_no) - 1) // 5000 + 1 AS bundle_no
      FROM data_records WHERE prefix(file_name, 'export/'))
GROUP BY bundle_no, file_name
