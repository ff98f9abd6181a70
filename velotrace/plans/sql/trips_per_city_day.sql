SELECT city, country, dd, type, count(*) AS trips, avg(CAST(time_diff AS DOUBLE)) AS avg_duration_s
FROM {_trips}
GROUP BY ALL
