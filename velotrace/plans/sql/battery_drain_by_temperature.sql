SELECT r.city, r.country, w.band_low, count(*) AS rides,
  sum(CAST(time_diff AS DOUBLE)) / 60 AS ride_minutes,
  -sum(CAST(energyLevel_diff AS DOUBLE)) AS energy_used,
  -sum(CAST(energyLevel_diff AS DOUBLE)) / (sum(CAST(time_diff AS DOUBLE)) / 60) AS energy_per_minute
FROM {_rides} r
LEFT JOIN (
  SELECT date, city, country, CAST(floor(any_value(t) / 5.0) * 5 AS INT) AS band_low
  FROM (SELECT date, city, country, trunc((temperature_min + temperature_max) / 2) AS t FROM weather_days)
  GROUP BY date, city, country
  HAVING count(DISTINCT t) = 1 AND count(t) = count(*)
) w ON w.date = r.dd AND w.city = r.city AND w.country = r.country
WHERE start_energy BETWEEN 0 AND 100 AND end_energy BETWEEN 0 AND 100
GROUP BY r.city, r.country, w.band_low
