SELECT src_file, dd, count(*) AS rows, count(DISTINCT sign) AS signs,
  CAST(date_diff('day', CAST(dd AS DATE), CAST(regexp_extract(src_file, 'landing/pings/(\d{4}-\d{2}-\d{2})/', 1) AS DATE)) AS INT) AS lag_days
FROM scooter_pings
WHERE dd <> regexp_extract(src_file, 'landing/pings/(\d{4}-\d{2}-\d{2})/', 1)
GROUP BY src_file, dd
