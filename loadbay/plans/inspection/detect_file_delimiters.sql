WITH texts AS (
    SELECT file_name, array_to_string(string_split(record_text, '"')[1:-1:2], '') AS outside
    FROM split_records WHERE record_text <> ''
),
votes AS (
    SELECT file_name, rank, delimiter, len(string_split(outside, mark)) AS width, count(*) AS votes
    FROM texts,
         (VALUES (1, 'comma', ','), (2, 'semicolon', ';'), (3, 'bar', '|'), (4, 'tab', chr(9)))
             AS candidates(rank, delimiter, mark)
    GROUP BY ALL
),
best AS (
    SELECT * FROM votes WHERE width >= 2
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY votes DESC, width DESC, rank) = 1
)
SELECT file_name, (SELECT count(*) FROM texts t WHERE t.file_name = f.file_name) AS records,
       delimiter, CAST(width AS INTEGER) AS field_count, coalesce(votes, 0) AS agreeing_records
FROM csv_files f LEFT JOIN best USING (file_name)
