SELECT *, 2 * 6371000.0 * asin(least(1.0, sqrt(
    pow(sin((radians(CAST(end_lat AS DOUBLE)) - radians(CAST(start_lat AS DOUBLE))) / 2), 2)
    + cos(radians(CAST(start_lat AS DOUBLE))) * cos(radians(CAST(end_lat AS DOUBLE)))
      * pow(sin((radians(CAST(end_lng AS DOUBLE)) - radians(CAST(start_lng AS DOUBLE))) / 2), 2)
  ))) AS distance_m
FROM {_rides}
