WITH v AS (SELECT dd, city, country, count(DISTINCT sign) AS vehicles FROM {_staged} GROUP BY ALL),
p AS (
  SELECT r.rides, v.vehicles,
    CASE WHEN w.temperature_avg > 7 THEN 'Very good' WHEN w.temperature_avg > 5 THEN 'Medium' ELSE 'Bad' END AS weather_type
  FROM {_rides_per_city_day} r JOIN {_single_weather} w USING (dd, city, country)
  JOIN v USING (dd, city, country)
)
SELECT weather_type, count(*) AS city_days, CAST(sum(rides) AS BIGINT) AS rides,
  CAST(sum(vehicles) AS BIGINT) AS vehicles, sum(rides) / sum(vehicles) AS rides_per_vehicle
FROM p GROUP BY weather_type
