SELECT f.file_name,
       CASE WHEN h.file_name IS NULL THEN 'no_header'
            WHEN names IS NULL THEN 'unreadable'
            WHEN names = expected THEN 'match'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS verdict,
       CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(
           [c FOR c IN expected IF NOT list_contains(names, c)], ','), '') END AS missing,
       CAST(len(names) - len([c FOR c IN expected IF list_contains(names, c)]) AS INTEGER)
           AS extra_fields
FROM csv_files f LEFT JOIN headers h ON h.file_name = f.file_name, order_columns
WHERE prefix(f.file_name, 'export/') OR prefix(f.file_name, 'inbox/')
