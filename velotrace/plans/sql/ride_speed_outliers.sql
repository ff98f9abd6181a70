SELECT sign, end_time, dd, city, distance_m, distance_m / CAST(time_diff AS DOUBLE) * 3.6 AS speed_kmh
FROM {_ride_distances}
WHERE distance_m / CAST(time_diff AS DOUBLE) * 3.6 > 45
