SELECT city, country, type, mm, count(DISTINCT dd) AS days, count(*) AS trips,
  count(DISTINCT sign) AS vehicles, avg(CAST(time_diff AS DOUBLE)) AS avg_duration_s,
  sum(CAST(time_diff AS DOUBLE)) AS total_duration_s
FROM {_trips}
GROUP BY ALL
