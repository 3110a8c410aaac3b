SELECT id AS ledger_id, file_name, record_no, order_number, line_number,
       CASE WHEN prefix(file_name, 'export/') THEN normalized ELSE orderdate END AS orderdate,
       customer_id, product_code, quantity, price_each, order_status, remarks
FROM file_metadata JOIN csv_files USING (file_name) JOIN checked USING (file_name)
WHERE (last_modified > load_timestamp) IS NOT TRUE
  AND file_name NOT IN (
      SELECT file_name FROM checked
      WHERE NOT sound OR fault = 'bad_date' AND prefix(file_name, 'export/'))
