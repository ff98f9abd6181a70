SELECT city, country, dd, CAST(floor((start_time % 86400) / 3600) AS INT) AS hour,
  count(*) AS rides, count(DISTINCT sign) AS vehicles, avg(CAST(time_diff AS DOUBLE)) AS avg_duration_s
FROM {_rides}
GROUP BY ALL
