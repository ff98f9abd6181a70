SELECT model, count(*) AS rides, sum(CAST(time_diff AS DOUBLE)) / 60.0 AS ride_minutes,
  -sum(CAST(energyLevel_diff AS DOUBLE)) AS energy_used,
  -sum(CAST(energyLevel_diff AS DOUBLE)) / nullif(sum(CAST(time_diff AS DOUBLE)) / 60.0, 0) AS energy_per_minute
FROM {_rides}
GROUP BY model
