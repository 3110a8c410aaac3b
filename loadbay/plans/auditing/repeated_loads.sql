SELECT l.*, (loads - 1) * coalesce(records, 0) AS surplus_rows,
       CAST((loads - 1) * coalesce(money, 0) AS DECIMAL(38, 2)) AS surplus_amount
FROM (SELECT file_name, count(*) AS loads, min(id) AS first_id, max(id) AS last_id,
             min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded
      FROM file_metadata GROUP BY file_name HAVING count(*) > 1) l
LEFT JOIN (SELECT file_name, count(*) AS records, sum(amount) AS money
           FROM checked WHERE sound GROUP BY file_name) USING (file_name)
