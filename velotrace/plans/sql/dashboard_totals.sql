WITH trips AS MATERIALIZED (SELECT *, lower(trim(city, ' ')) AS key FROM {_trips}),
names AS (
  SELECT country, key, spelling FROM (
    SELECT country, key, trim(city, ' ') AS spelling,
      row_number() OVER (PARTITION BY country, key ORDER BY count(*) DESC, trim(city, ' ')) AS place
    FROM trips GROUP BY country, key, trim(city, ' ')
  ) WHERE place = 1
)
SELECT country, spelling AS city, type, dd, count(*) AS trips, count(DISTINCT sign) AS vehicles,
  avg(time_diff) AS avg_duration_s, min(time_diff) AS min_duration_s, max(time_diff) AS max_duration_s
FROM trips JOIN names USING (country, key)
GROUP BY GROUPING SETS (
  (country, spelling, type, dd), (country, spelling, type), (country, spelling, dd), (country, spelling),
  (country, type, dd), (country, type), (country, dd), (country), (type, dd), (type), (dd), ()
)
