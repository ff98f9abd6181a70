-- The number of rides under way is counted anew for every second in which a ride starts or ends.
WITH rides AS MATERIALIZED (SELECT city, country, dd, start_time, end_time FROM {_rides}),
moments AS (
  SELECT city, country, dd, moment, lead(moment) OVER (PARTITION BY city, country, dd ORDER BY moment) AS until
  FROM (SELECT city, country, dd, start_time AS moment FROM rides UNION SELECT city, country, dd, end_time FROM rides)
),
levels AS (
  SELECT m.city, m.country, m.dd, m.moment, any_value(m.until) - m.moment AS lasts, count(*) AS n
  FROM moments m JOIN rides r ON r.city = m.city AND r.country = m.country AND r.dd = m.dd
    AND r.start_time <= m.moment AND m.moment < r.end_time
  GROUP BY m.city, m.country, m.dd, m.moment
)
SELECT city, country, dd, n AS peak_rides, min(moment) AS peak_time, sum(lasts) AS peak_seconds
FROM levels l
WHERE n = (SELECT max(n) FROM levels x WHERE x.city = l.city AND x.country = l.country AND x.dd = l.dd)
GROUP BY city, country, dd, n
