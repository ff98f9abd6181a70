SELECT date AS dd, city, country,
  CAST(trunc((any_value(temperature_min) + any_value(temperature_max)) / 2) AS INT) AS temperature_avg,
  any_value(rain) AS rain, any_value(humidity) AS humidity
FROM (SELECT DISTINCT * FROM weather_days)
GROUP BY date, city, country
HAVING count(*) = 1
