WITH d AS (
  SELECT *, sum(CASE WHEN time_diff IS NULL OR time_diff >= 150 THEN 1 ELSE 0 END)
    OVER (PARTITION BY dd, sign ORDER BY time, energyLevel, lat, lng
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM {_deltas}
)
SELECT sign, dd, min(time) AS session_start, max(time) AS session_end, count(*) AS pings,
  arg_min(energyLevel, (time, energyLevel, lat, lng)) AS start_energy,
  arg_max(energyLevel, (time, energyLevel, lat, lng)) AS end_energy
FROM d GROUP BY sign, dd, sid
