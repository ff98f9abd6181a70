SELECT provider, manufacturer, model, type, count(*) AS trips, count(DISTINCT sign) AS vehicles,
  avg(CAST(time_diff AS DOUBLE)) AS avg_duration_s, avg(CAST(energyLevel_diff AS DOUBLE)) AS avg_energy_change
FROM {_trips}
GROUP BY ALL
