SELECT city, country, dd, CAST(floor((time % 86400) / 3600) AS INT) AS hour,
  CAST(floor(CAST(lat AS DOUBLE) / 0.001) AS BIGINT) AS cell_lat,
  CAST(floor(CAST(lng AS DOUBLE) / 0.001) AS BIGINT) AS cell_lng,
  count(DISTINCT sign) AS vehicles, count(*) AS pings
FROM {_staged}
WHERE NOT (lat = 0 AND lng = 0)
GROUP BY ALL
