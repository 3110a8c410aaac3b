WITH cells AS (
    SELECT unnest(names) AS column_name, unnest(fields) AS cell
    FROM data_records JOIN headers USING (file_name)
    WHERE len(names) >= 2 AND len(fields) = len(names)
)
SELECT *, CASE WHEN filled = 0 THEN 'string'
               WHEN integers * 10 >= filled * 9 THEN 'bigint'
               WHEN decimals * 10 >= filled * 9 THEN 'decimal'
               WHEN dates * 10 >= filled * 9 THEN 'date' ELSE 'string' END AS inferred_type
FROM (SELECT column_name, count(nullif(cell, '')) AS filled,
             count(*) - count(nullif(cell, '')) AS blanks, count(as_bigint) AS integers,
             count(as_price) AS decimals, count(day) AS dates,
             CAST(coalesce(max(length(cell)), 0) AS INTEGER) AS max_length
      FROM cells LEFT JOIN readings ON text = cell GROUP BY column_name)
