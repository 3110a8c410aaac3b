SELECT file_name, record_no, fault AS reason,
       CASE fault WHEN 'bad_value' THEN misfit WHEN 'bad_date' THEN 'orderdate' END AS column_name,
       record_text
FROM checked WHERE fault IS NOT NULL
