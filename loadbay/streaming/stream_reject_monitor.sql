SELECT split_part(file_name, '/', 1) AS zone,
       CASE WHEN len(string_split(file_name, '/')) > 3 THEN split_part(file_name, '/', 3) END
           AS sender,
       count(*) AS data_records, count(*) FILTER (NOT sound) AS unsound,
       count(*) FILTER (fault = 'bad_date') AS bad_dates, 20 * count(fault) > count(*) AS alert
FROM judged_records GROUP BY ALL
