-- Staged pings with the previous ping of the same vehicle and day and the differences.
SELECT s.*,
  lag(time) OVER w AS prev_time,
  lag(energyLevel) OVER w AS prev_energy,
  lag(lat) OVER w AS prev_lat,
  lag(lng) OVER w AS prev_lng,
  CAST(time AS DOUBLE) - CAST(lag(time) OVER w AS DOUBLE) AS time_diff,
  CAST(energyLevel AS DOUBLE) - CAST(lag(energyLevel) OVER w AS DOUBLE) AS energyLevel_diff,
  CAST(lat AS DOUBLE) - CAST(lag(lat) OVER w AS DOUBLE) AS lat_diff,
  CAST(lng AS DOUBLE) - CAST(lag(lng) OVER w AS DOUBLE) AS lng_diff
FROM {_staged} s
WINDOW w AS (PARTITION BY dd, sign ORDER BY time, energyLevel, lat, lng)
