-- Classified gaps as rows of the trips table.
SELECT category, city, code, country, dd,
  CAST(energyLevel AS FLOAT) AS end_energy, lat AS end_lat, lng AS end_lng, time AS end_time,
  CAST(energyLevel_diff AS FLOAT) AS energyLevel_diff, energyType, lastActivity, manufacturer,
  mm, model, provider, sign,
  CAST(prev_energy AS FLOAT) AS start_energy, prev_lat AS start_lat, prev_lng AS start_lng,
  prev_time AS start_time, CAST(time_diff AS FLOAT) AS time_diff,
  strftime(make_timestamp(CAST(time AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS time_parsed,
  type, yyyy
FROM {_classified}
WHERE type <> '_'
