SELECT city, country, dd, count(*) AS rides, sum(distance_m) / 1000.0 AS total_km,
  avg(distance_m) AS avg_m, max(distance_m) AS max_m
FROM {_ride_distances}
GROUP BY ALL
