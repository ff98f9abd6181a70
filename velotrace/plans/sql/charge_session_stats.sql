SELECT city, country, dd, count(*) AS charges, count(DISTINCT sign) AS vehicles,
  sum(CAST(energyLevel_diff AS DOUBLE)) AS energy_gained,
  avg(CAST(energyLevel_diff AS DOUBLE)) AS avg_gain,
  avg(CAST(time_diff AS DOUBLE)) AS avg_duration_s,
  sum(CAST(energyLevel_diff AS DOUBLE)) / nullif(sum(CAST(time_diff AS DOUBLE)) / 3600.0, 0) AS gain_per_hour
FROM {_trips} WHERE type = 'charge'
GROUP BY ALL
