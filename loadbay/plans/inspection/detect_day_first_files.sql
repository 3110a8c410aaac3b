WITH tried AS (
    SELECT file_name, us_day IS NOT NULL AS month_first,
           coalesce(regexp_full_match(orderdate, '(?s)[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( .*)?')
                    AND NOT prefix(split_part(orderdate, '/', 3), '0000')
                    AND try_strptime(split_part(orderdate, ' ', 1), '%d/%m/%Y') IS NOT NULL,
                    false) AS day_first
    FROM delivered LEFT JOIN readings ON text = orderdate
)
SELECT *, CASE WHEN month_first_only > 0 AND day_first_only > 0 THEN 'mixed'
               WHEN month_first_only > 0 THEN 'month_first'
               WHEN day_first_only > 0 THEN 'day_first' ELSE 'undecided' END AS verdict
FROM (SELECT file_name,
             count(*) FILTER (month_first AND NOT day_first) AS month_first_only,
             count(*) FILTER (day_first AND NOT month_first) AS day_first_only,
             count(*) FILTER (day_first AND month_first) AS ambiguous,
             count(*) FILTER (NOT day_first AND NOT month_first) AS other
      FROM tried GROUP BY file_name)
