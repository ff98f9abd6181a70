-- Ride start and end points per 0.001-degree cell, per city, country and kind.
SELECT city, country, 'start' AS kind,
  CAST(floor(CAST(start_lat AS DOUBLE) / 0.001) AS BIGINT) AS cell_lat,
  CAST(floor(CAST(start_lng AS DOUBLE) / 0.001) AS BIGINT) AS cell_lng
FROM {_rides}
UNION ALL
SELECT city, country, 'end',
  CAST(floor(CAST(end_lat AS DOUBLE) / 0.001) AS BIGINT),
  CAST(floor(CAST(end_lng AS DOUBLE) / 0.001) AS BIGINT)
FROM {_rides}
