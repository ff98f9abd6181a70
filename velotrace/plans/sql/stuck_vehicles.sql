WITH p AS (SELECT * FROM {_staged} WHERE NOT (lat = 0 AND lng = 0)),
g AS (
  SELECT sign, count(DISTINCT dd) AS days, count(*) AS pings, min(time) AS first_time,
    max(time) AS last_time,
    CAST(max(lat) AS DOUBLE) - CAST(min(lat) AS DOUBLE) AS dlat,
    CAST(max(lng) AS DOUBLE) - CAST(min(lng) AS DOUBLE) AS dlng
  FROM p GROUP BY sign
), c AS (
  SELECT sign, city FROM (
    SELECT sign, city, row_number() OVER (PARTITION BY sign ORDER BY count(*) DESC, city) AS rn
    FROM p GROUP BY sign, city
  ) WHERE rn = 1
)
SELECT g.sign, c.city, days, pings, first_time, last_time
FROM g JOIN c USING (sign)
WHERE days >= 2 AND dlat < 0.0005 AND dlng < 0.0005
