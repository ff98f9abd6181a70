WITH p AS (
  SELECT sign, dd, count(*) AS pings, min(time) AS first_ping, max(time) AS last_ping,
    arg_max(city, (time, energyLevel, lat, lng, city, country)) AS city,
    arg_max(country, (time, energyLevel, lat, lng, city, country)) AS country
  FROM {_staged} GROUP BY sign, dd
)
SELECT sign, dd, city, country, pings, first_ping, last_ping, last_ping - first_ping AS span_s
FROM p
WHERE last_ping - first_ping >= 21600
  AND NOT EXISTS (SELECT 1 FROM {_rides} r WHERE r.sign = p.sign AND r.dd = p.dd)
