SELECT date, city, country, count(*) AS rows,
  count(DISTINCT (temperature_min, temperature_max, rain, humidity)) AS distinct_rows
FROM weather_days
GROUP BY date, city, country
HAVING count(*) > 1
