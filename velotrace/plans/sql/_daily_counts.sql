SELECT 'ping_staging' AS table_name,
  (SELECT count(*) FROM {_staged} WHERE dd = {_latest_day}) AS rows_for_day
UNION ALL SELECT 'weather_staging', (SELECT count(*) FROM weather_days)
UNION ALL SELECT 'trips_table', (SELECT count(*) FROM {_trips_written} WHERE dd = {_latest_day})
UNION ALL SELECT 'weather', (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_days))
UNION ALL SELECT 'trips_aggregate', (SELECT count(*) FROM {_trips_aggregate} WHERE dd = {_latest_day})
UNION ALL SELECT 'base_aggregate', (SELECT count(*) FROM {_base_aggregate} WHERE dd = {_latest_day})
