WITH p AS (
  SELECT sign, dd, count(*) AS pings, min(time) AS first_ping, max(time) AS last_ping
  FROM {_staged} GROUP BY sign, dd
), t AS (
  SELECT sign, dd,
    count(*) FILTER (WHERE type = 'ride') AS rides,
    count(*) FILTER (WHERE type = 'charge') AS charges,
    count(*) FILTER (WHERE type = 'maintenance') AS maintenances,
    CAST(coalesce(sum(time_diff) FILTER (WHERE type = 'ride'), 0) AS BIGINT) AS ride_seconds
  FROM {_trips} GROUP BY sign, dd
)
SELECT p.sign, p.dd, pings, first_ping, last_ping,
  CAST(coalesce(rides, 0) AS BIGINT) AS rides, CAST(coalesce(charges, 0) AS BIGINT) AS charges,
  CAST(coalesce(maintenances, 0) AS BIGINT) AS maintenances,
  CAST(coalesce(ride_seconds, 0) AS BIGINT) AS ride_seconds,
  coalesce(ride_seconds, 0) / 86400.0 AS rented_share
FROM p LEFT JOIN t USING (sign, dd)
