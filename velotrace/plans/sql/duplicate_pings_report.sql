SELECT sign, time, count(*) AS rows,
  count(DISTINCT (city, country, lat, lng, model, sign, code, energyLevel, energyType,
    lastActivity, manufacturer, provider, time, yyyy, mm, dd, category, src_file, src_line)) AS distinct_rows,
  coalesce(list_sort(list_distinct(list(energyLevel) FILTER (WHERE energyLevel IS NOT NULL))), []) AS energy_levels
FROM scooter_pings
WHERE sign IS NOT NULL
GROUP BY sign, time
HAVING count(*) > 1
