SELECT * FROM stored_normalized
EXCEPT ALL
SELECT n.* EXCLUDE (file_name, record_no)
FROM normalized n
JOIN (SELECT file_name FROM file_metadata
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY id) > 1) USING (file_name)
