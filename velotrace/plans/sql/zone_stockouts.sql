-- Every zone is laid against every clock hour; runs of empty hours keep hour minus rank constant.
WITH pings AS MATERIALIZED (
  SELECT DISTINCT CAST(floor(CAST(lat AS DOUBLE) / 0.01) AS BIGINT) AS cell_lat,
    CAST(floor(CAST(lng AS DOUBLE) / 0.01) AS BIGINT) AS cell_lng, CAST(floor(time / 3600.0) AS BIGINT) AS hour
  FROM {_staged}
),
zones AS (
  SELECT CAST(floor(CAST(start_lat AS DOUBLE) / 0.01) AS BIGINT) AS cell_lat,
    CAST(floor(CAST(start_lng AS DOUBLE) / 0.01) AS BIGINT) AS cell_lng, count(*) AS ride_starts
  FROM {_rides} WHERE NOT (start_lat = 0 AND start_lng = 0) GROUP BY ALL
),
clock AS (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM pings),
empty AS (
  SELECT cell_lat, cell_lng, hour - row_number() OVER (PARTITION BY cell_lat, cell_lng ORDER BY hour) AS run
  FROM zones CROSS JOIN clock ANTI JOIN pings USING (cell_lat, cell_lng, hour)
),
runs AS (SELECT cell_lat, cell_lng, run, count(*) AS n FROM empty GROUP BY ALL)
SELECT cell_lat, cell_lng, any_value(ride_starts) AS ride_starts, (SELECT count(*) FROM clock) AS hours,
  coalesce(sum(n), 0) AS empty_hours, coalesce(max(n), 0) AS longest_empty_hours
FROM zones LEFT JOIN runs USING (cell_lat, cell_lng)
GROUP BY cell_lat, cell_lng
