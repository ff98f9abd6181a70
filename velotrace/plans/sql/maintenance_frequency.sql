WITH d AS (SELECT sign, count(DISTINCT dd) AS days FROM {_staged} GROUP BY sign),
m AS (
  SELECT sign, count(*) AS maintenances, CAST(sum(time_diff) AS BIGINT) AS maintenance_seconds,
    max(end_time) AS last_maintenance_end
  FROM {_trips} WHERE type = 'maintenance' GROUP BY sign
)
SELECT sign, days, CAST(coalesce(maintenances, 0) AS BIGINT) AS maintenances,
  CAST(coalesce(maintenance_seconds, 0) AS BIGINT) AS maintenance_seconds, last_maintenance_end
FROM d LEFT JOIN m USING (sign)
