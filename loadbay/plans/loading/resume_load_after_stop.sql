SELECT * EXCLUDE (record_no) FROM normalized WHERE file_name IN (SELECT file_name FROM resumed)
