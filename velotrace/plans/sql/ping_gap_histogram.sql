SELECT city, country, dd,
  CASE WHEN time_diff < 150 THEN '0-149' WHEN time_diff < 600 THEN '150-599'
       WHEN time_diff < 3600 THEN '600-3599' WHEN time_diff < 18000 THEN '3600-17999'
       ELSE '18000+' END AS bucket,
  count(*) AS gaps, count(DISTINCT sign) AS vehicles
FROM {_deltas}
WHERE time_diff IS NOT NULL
GROUP BY ALL
