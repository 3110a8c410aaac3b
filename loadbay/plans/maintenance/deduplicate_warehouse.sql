SELECT *, count(*) AS copies FROM stored_normalized GROUP BY ALL
