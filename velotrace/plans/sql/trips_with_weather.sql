WITH w AS (
  SELECT DISTINCT date AS dd, city, country,
    CAST(trunc((temperature_min + temperature_max) / 2) AS FLOAT) AS temperature_avg,
    CASE WHEN trunc((temperature_min + temperature_max) / 2) > 7 THEN 'Very good'
         WHEN trunc((temperature_min + temperature_max) / 2) > 5 THEN 'Medium' ELSE 'Bad' END AS weather_type
  FROM weather_days
)
SELECT sign, end_time, t.dd, t.city, t.country, type, time_diff, temperature_avg, weather_type
FROM {_trips} t LEFT JOIN w ON t.dd = w.dd AND t.city = w.city AND t.country = w.country
