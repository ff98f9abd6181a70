SELECT d.dd, d.city, d.country, CAST(coalesce(r.rides, 0) AS BIGINT) AS rides
FROM (SELECT DISTINCT dd, city, country FROM {_staged}) d
LEFT JOIN (SELECT dd, city, country, count(*) AS rides FROM {_rides} GROUP BY ALL) r
  USING (dd, city, country)
