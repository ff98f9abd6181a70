-- Each staged ping with the class of the gap before it.
SELECT d.*,
  CASE
    WHEN time_diff >= 18000 THEN 'maintenance'
    WHEN time_diff >= 150 AND (abs(lat_diff) >= 0.0005 OR abs(lng_diff) >= 0.0005)
         AND energyLevel_diff <= 0 THEN 'ride'
    WHEN time_diff >= 150 AND energyLevel_diff >= 10 THEN 'charge'
    ELSE '_'
  END AS type
FROM {_deltas} d
