SELECT wanted AS prefix, object_key AS file_name, size_bytes, suffix(object_key, '.csv') AS is_csv,
       length(object_key) <= 255 AS fits_ledger,
       row_number() OVER (PARTITION BY wanted ORDER BY object_key) AS position
FROM landing_objects
JOIN (VALUES ('data/'), ('data'), ('export/'), ('inbox/'), ('missing/')) AS prefixes(wanted)
    ON prefix(object_key, wanted)
