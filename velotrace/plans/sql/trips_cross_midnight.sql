WITH d AS (
  SELECT s.*,
    lag(time) OVER w AS prev_time, lag(energyLevel) OVER w AS prev_energy,
    lag(lat) OVER w AS prev_lat, lag(lng) OVER w AS prev_lng,
    CAST(time AS DOUBLE) - CAST(lag(time) OVER w AS DOUBLE) AS time_diff,
    CAST(energyLevel AS DOUBLE) - CAST(lag(energyLevel) OVER w AS DOUBLE) AS energyLevel_diff,
    CAST(lat AS DOUBLE) - CAST(lag(lat) OVER w AS DOUBLE) AS lat_diff,
    CAST(lng AS DOUBLE) - CAST(lag(lng) OVER w AS DOUBLE) AS lng_diff
  FROM {_staged} s
  WINDOW w AS (PARTITION BY sign ORDER BY time, energyLevel, lat, lng)
), c AS (
  SELECT d.*, CASE
      WHEN time_diff >= 18000 THEN 'maintenance'
      WHEN time_diff >= 150 AND (abs(lat_diff) >= 0.0005 OR abs(lng_diff) >= 0.0005)
           AND energyLevel_diff <= 0 THEN 'ride'
      WHEN time_diff >= 150 AND energyLevel_diff >= 10 THEN 'charge'
      ELSE '_' END AS type
  FROM d
)
SELECT category, city, code, country, dd,
  CAST(energyLevel AS FLOAT) AS end_energy, lat AS end_lat, lng AS end_lng, time AS end_time,
  CAST(energyLevel_diff AS FLOAT) AS energyLevel_diff, energyType, lastActivity, manufacturer,
  mm, model, provider, sign,
  CAST(prev_energy AS FLOAT) AS start_energy, prev_lat AS start_lat, prev_lng AS start_lng,
  prev_time AS start_time, CAST(time_diff AS FLOAT) AS time_diff,
  strftime(make_timestamp(CAST(time AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS time_parsed,
  type, yyyy
FROM c WHERE type <> '_'
