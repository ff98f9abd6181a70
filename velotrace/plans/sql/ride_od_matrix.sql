SELECT city, country,
  CAST(floor(CAST(start_lat AS DOUBLE) / 0.01) AS BIGINT) AS start_cell_lat,
  CAST(floor(CAST(start_lng AS DOUBLE) / 0.01) AS BIGINT) AS start_cell_lng,
  CAST(floor(CAST(end_lat AS DOUBLE) / 0.01) AS BIGINT) AS end_cell_lat,
  CAST(floor(CAST(end_lng AS DOUBLE) / 0.01) AS BIGINT) AS end_cell_lng,
  count(*) AS rides, avg(CAST(time_diff AS DOUBLE)) AS avg_duration_s
FROM {_rides}
GROUP BY ALL
