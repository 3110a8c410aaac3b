WITH separators(rank, sep) AS (VALUES (1, ','), (2, ';'), (3, '|'), (4, chr(9))),
-- Every record, split by every separator.
readings_by_separator AS (
    SELECT file_name, record_no, rank,
           CASE WHEN regexp_full_match(
                    sep || body,
                    replace('(?:[@](?:"(?:[^"]|"")*"|[^"@\r\n][^@\r\n]*|))+', '@', sep))
                THEN [CASE WHEN f IN ('', '\N') THEN NULL
                           WHEN prefix(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                           ELSE f END
                      FOR f IN regexp_extract_all(
                          sep || body, replace('[@]("(?:[^"]|"")*"|[^@]*)', '@', sep), 1)]
           END AS fields
    FROM separators, (
        SELECT file_name, record_no,
               CASE WHEN record_no = 1 AND prefix(record_text, chr(65279))
                    THEN substr(record_text, 2) ELSE record_text END AS body
        FROM csv_files JOIN landing_records ON object_key = file_name
        WHERE prefix(file_name, 'inbox/') AND length(file_name) <= 255 AND record_text <> ''
    )
),
layouts AS (
    SELECT file_name, rank, len(names) AS width,
           [least(list_position(names, expected[n]), list_position(names, others[n]))
            FOR n IN range(1, 10)] AS places
    FROM order_columns, (
        SELECT *, ['order no', 'pos', 'placed', 'account', 'article', 'qty', 'unit price', 'state',
                   'memo'] AS others,
               [translate(trim(f, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                FOR f IN fields] AS names
        FROM readings_by_separator WHERE record_no = 1
    )
    WHERE places[1] IS NOT NULL AND places[2] IS NOT NULL
    QUALIFY rank = min(rank) OVER (PARTITION BY file_name)
),
kept AS (
    SELECT * FROM (
        SELECT file_name, record_no, [fields[place] FOR place IN places] AS v,
               CASE WHEN len(split(file_name, '/')) > 3 THEN split_part(file_name, '/', 3) END
                   AS sender
        FROM readings_by_separator JOIN layouts USING (file_name, rank)
        WHERE record_no <> 1 AND len(fields) = width
    )
    WHERE list_bool_and([v[n] IS NULL OR regexp_full_match(v[n], '-?[0-9]+')
                             AND try_cast(v[n] AS BIGINT) IS NOT NULL
                             AND (n IN (1, 4) OR try_cast(v[n] AS INTEGER) IS NOT NULL)
                         FOR n IN [1, 2, 4, 6]])
      AND (v[7] IS NULL OR regexp_full_match(v[7], '-?[0-9]{1,8}(\.[0-9]{1,2})?'))
),
dated AS (
    SELECT *, try_cast(d.y || '-' || d.a || '-' || d.b AS DATE) AS month_first,
           try_cast(d.y || '-' || d.b || '-' || d.a AS DATE) AS day_first
    FROM (
        SELECT *, CASE WHEN NOT regexp_matches(v[3], '^[0-9]+/[0-9]+/0000') THEN regexp_extract(
                      v[3], '(?s)^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: .*)?$', ['a', 'b', 'y'])
                  END AS d
        FROM kept
    )
),
decided AS (
    SELECT *, coalesce(CASE WHEN count(day_first) OVER firm > count(month_first) OVER firm
                            THEN day_first END, month_first) AS day
    FROM dated WINDOW firm AS (PARTITION BY sender)
)
SELECT file_name, record_no, v[1]::BIGINT AS order_number, v[2]::INTEGER AS line_number,
       coalesce(CAST(day AS VARCHAR) || ' 00:00:00', v[3]) AS orderdate, v[4]::BIGINT AS customer_id,
       v[5] AS product_code, v[6]::INTEGER AS quantity, v[7]::DECIMAL(10, 2) AS price_each,
       v[8] AS order_status, v[9] AS remarks
FROM decided
WHERE day IS NOT NULL OR coalesce(v[3], '') = ''
   OR regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND NOT prefix(v[3], '0000') AND try_cast(substr(v[3], 1, 10) AS DATE) IS NOT NULL
