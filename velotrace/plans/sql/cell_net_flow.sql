WITH p AS (
  SELECT city, country, dd, 1 AS s,
    CAST(floor(CAST(start_lat AS DOUBLE) / 0.01) AS BIGINT) AS cell_lat,
    CAST(floor(CAST(start_lng AS DOUBLE) / 0.01) AS BIGINT) AS cell_lng
  FROM {_rides}
  UNION ALL
  SELECT city, country, dd, 0,
    CAST(floor(CAST(end_lat AS DOUBLE) / 0.01) AS BIGINT),
    CAST(floor(CAST(end_lng AS DOUBLE) / 0.01) AS BIGINT)
  FROM {_rides}
)
SELECT city, country, dd, cell_lat, cell_lng,
  count(*) FILTER (WHERE s = 1) AS starts, count(*) FILTER (WHERE s = 0) AS ends,
  count(*) FILTER (WHERE s = 0) - count(*) FILTER (WHERE s = 1) AS net
FROM p GROUP BY ALL
