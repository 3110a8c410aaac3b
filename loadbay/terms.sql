-- Relations that the .sql files beside the queries build on.
WITH csv_files AS (
    SELECT object_key AS file_name, size_bytes, last_modified
    FROM landing_objects WHERE suffix(object_key, '.csv')
),
-- Every non-empty record or header of a CSV key, listed or not, with its unquoted fields.
split_records AS (
    SELECT file_name, record_no, record_text, is_header,
           file_name IN (SELECT file_name FROM csv_files) AS listed,
           CASE WHEN regexp_full_match(
                    ',' || body, '(?:,(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|))+')
                THEN [CASE WHEN f IN ('', '\N') THEN NULL
                           WHEN prefix(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                           ELSE f END
                      FOR f IN regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1)]
           END AS fields
    FROM (
        SELECT *, CASE WHEN is_header AND prefix(record_text, chr(65279))
                       THEN substr(record_text, 2) ELSE record_text END AS body
        FROM (
            SELECT object_key AS file_name, record_no, record_text,
                   record_no = 1 AND (prefix(object_key, 'export/') OR prefix(object_key, 'inbox/'))
                       AS is_header
            FROM landing_records WHERE suffix(object_key, '.csv')
        )
    )
    WHERE is_header OR record_text <> ''
),
data_records AS (SELECT * FROM split_records WHERE listed AND NOT is_header),
headers AS (
    SELECT file_name,
           [translate(trim(coalesce(f, ''), ' '),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR f IN fields] AS names
    FROM split_records WHERE listed AND is_header
),
order_columns AS (
    SELECT ['order_number', 'line_number', 'orderdate', 'customer_id', 'product_code',
            'quantity', 'price_each', 'order_status', 'remarks'] AS expected
),
-- What each text that occurs as a field means as a number and as a date.
readings AS (
    SELECT text, as_bigint, try_cast(as_bigint AS INTEGER) AS as_int, as_price, us_day,
           coalesce(us_day, normal_day) AS day,
           coalesce(CAST(us_day AS VARCHAR) || ' 00:00:00', text) AS normalized
    FROM (
        SELECT text,
               CASE WHEN regexp_full_match(text, '-?[0-9]+')
                    THEN try_cast(text AS BIGINT) END AS as_bigint,
               CASE WHEN regexp_full_match(text, '-?[0-9]{1,8}(\.[0-9]{1,2})?')
                    THEN try_cast(text AS DECIMAL(10, 2)) END AS as_price,
               CASE WHEN regexp_full_match(text, '(?s)[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( .*)?')
                         AND NOT prefix(split_part(text, '/', 3), '0000')
                    THEN try_cast(substr(split_part(text, '/', 3), 1, 4) || '-'
                                  || split_part(text, '/', 1) || '-' || split_part(text, '/', 2)
                                  AS DATE) END AS us_day,
               CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} '
                                           || '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                         AND NOT prefix(text, '0000')
                    THEN try_cast(substr(text, 1, 10) AS DATE) END AS normal_day
        FROM (SELECT unnest(fields) AS text FROM split_records
              UNION SELECT orderdate FROM warehouse_orders)
    )
),
-- Data records bound by position, with their first fault.
judged_records AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'broken_quoting'
                   WHEN len(fields) <> 9 THEN 'wrong_width'
                   WHEN misfit IS NOT NULL THEN 'bad_value'
                   WHEN orderdate <> '' AND day IS NULL THEN 'bad_date' END AS fault,
           coalesce(len(fields) = 9 AND misfit IS NULL, false) AS sound,
           coalesce(CAST(quantity AS DECIMAL(20, 0)) * price_each, 0) AS amount
    FROM (
        SELECT r.*, n.as_bigint AS order_number, l.as_int AS line_number, fields[3] AS orderdate,
               c.as_bigint AS customer_id, fields[5] AS product_code, q.as_int AS quantity,
               p.as_price AS price_each, fields[8] AS order_status, fields[9] AS remarks,
               d.day, d.normalized,
               CASE WHEN fields[1] IS NOT NULL AND n.as_bigint IS NULL THEN 'order_number'
                    WHEN fields[2] IS NOT NULL AND l.as_int IS NULL THEN 'line_number'
                    WHEN fields[4] IS NOT NULL AND c.as_bigint IS NULL THEN 'customer_id'
                    WHEN fields[6] IS NOT NULL AND q.as_int IS NULL THEN 'quantity'
                    WHEN fields[7] IS NOT NULL AND p.as_price IS NULL THEN 'price_each'
               END AS misfit
        FROM split_records r
        LEFT JOIN readings n ON n.text = fields[1]
        LEFT JOIN readings l ON l.text = fields[2]
        LEFT JOIN readings d ON d.text = fields[3]
        LEFT JOIN readings c ON c.text = fields[4]
        LEFT JOIN readings q ON q.text = fields[6]
        LEFT JOIN readings p ON p.text = fields[7]
        WHERE NOT is_header
    )
),
checked AS (SELECT * FROM judged_records WHERE listed),
-- Sound rows of listed files, as delivered and with normalized dates.
delivered AS (
    SELECT file_name, record_no, order_number, line_number, orderdate, customer_id, product_code,
           quantity, price_each, order_status, remarks
    FROM checked WHERE sound
),
normalized AS (
    SELECT file_name, record_no, order_number, line_number, normalized AS orderdate, customer_id,
           product_code, quantity, price_each, order_status, remarks
    FROM checked WHERE sound
),
-- Each CSV file with whether a strict load refuses it. Dates are not checked under data/.
file_verdicts AS (
    SELECT file_name, split_part(file_name, '/', 1) || '/' AS zone, count(record_no) AS records,
           length(file_name) > 255
               OR count(*) FILTER (NOT sound OR fault = 'bad_date' AND NOT prefix(file_name, 'data/'))
                  > 0 AS bad
    FROM csv_files LEFT JOIN checked USING (file_name)
    WHERE contains(file_name, '/')
    GROUP BY file_name
),
strictly_loaded AS (
    SELECT * FROM file_verdicts QUALIFY NOT bool_or(bad) OVER (PARTITION BY zone ORDER BY file_name)
),
resumed AS (
    SELECT * FROM file_verdicts
    WHERE zone = 'export/' AND file_name NOT IN (SELECT file_name FROM file_metadata)
    QUALIFY NOT bool_or(bad) OVER (ORDER BY file_name)
),
stored AS (
    SELECT w.*, day, normalized, substr(CAST(day AS VARCHAR), 1, 7) AS order_month,
           coalesce(CAST(quantity AS DECIMAL(20, 0)) * price_each, 0) AS amount
    FROM warehouse_orders w LEFT JOIN readings ON text = orderdate
),
stored_normalized AS (
    SELECT order_number, line_number, normalized AS orderdate, customer_id, product_code, quantity,
           price_each, order_status, remarks
    FROM stored
),
sales AS (
    SELECT order_number, line_number, strftime(order_date, '%m/%d/%Y') AS orderdate, customer_id,
           product_code, quantity, price_each, order_status, remarks, order_date,
           coalesce(CAST(quantity AS DECIMAL(20, 0)) * price_each, 0) AS amount
    FROM source_order_lines JOIN source_orders USING (order_number)
),
changes AS (
    SELECT DISTINCT * FROM order_changes WHERE change_type IN ('insert', 'update', 'delete')
),
merged_orders AS (
    SELECT * FROM source_orders WHERE order_number NOT IN (SELECT order_number FROM changes)
    UNION ALL
    SELECT order_number, customer_id, order_date, order_status, remarks, changed_at
    FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY order_number) AND change_type <> 'delete'
),
uploads AS (SELECT DISTINCT * FROM bucket_events WHERE event_type IN ('put', 'copy'))
