SELECT date AS dd, city, country, temperature_min, temperature_max,
  CAST(trunc((temperature_min + temperature_max) / 2) AS FLOAT) AS temperature_avg,
  rain, humidity,
  CASE WHEN trunc((temperature_min + temperature_max) / 2) > 7 THEN 'Very good'
       WHEN trunc((temperature_min + temperature_max) / 2) > 5 THEN 'Medium'
       ELSE 'Bad' END AS weather_type
FROM (SELECT DISTINCT * FROM weather_days)
