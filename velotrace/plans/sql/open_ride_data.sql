WITH r AS (
  SELECT row_number() OVER () AS id, country, dd, sign, time_diff,
    CAST(floor((start_time % 86400) / 3600.0) AS INT) AS start_hour,
    CAST(floor(CAST(start_lat AS DOUBLE) / 0.1) AS BIGINT) AS start_cell_lat,
    CAST(floor(CAST(start_lng AS DOUBLE) / 0.1) AS BIGINT) AS start_cell_lng,
    CAST(floor(CAST(end_lat AS DOUBLE) / 0.1) AS BIGINT) AS end_cell_lat,
    CAST(floor(CAST(end_lng AS DOUBLE) / 0.1) AS BIGINT) AS end_cell_lng
  FROM {_rides}
  WHERE NOT (start_lat = 0 AND start_lng = 0) AND NOT (end_lat = 0 AND end_lng = 0)
), a AS (
  SELECT *, concat_ws('/', country, dd, start_cell_lat, start_cell_lng, end_cell_lat, end_cell_lng) AS way FROM r
), one AS (
  SELECT way, start_hour FROM a GROUP BY ALL HAVING count(DISTINCT sign) >= 5
), b AS (SELECT * FROM a ANTI JOIN one USING (way, start_hour)),
two AS (SELECT way FROM b GROUP BY ALL HAVING count(DISTINCT sign) >= 5),
c AS (SELECT * FROM b ANTI JOIN two USING (way))
SELECT 1 AS level, country, dd, start_hour, start_cell_lat, start_cell_lng, end_cell_lat, end_cell_lng,
  count(*) AS rides, avg(CAST(time_diff AS DOUBLE)) AS avg_duration_s
FROM a SEMI JOIN one USING (way, start_hour) GROUP BY ALL
UNION ALL
SELECT 2, country, dd, NULL, start_cell_lat, start_cell_lng, end_cell_lat, end_cell_lng, count(*), avg(CAST(time_diff AS DOUBLE))
FROM b SEMI JOIN two USING (way) GROUP BY ALL
UNION ALL
SELECT 3, country, dd, NULL, NULL, NULL, NULL, NULL, count(*), avg(CAST(time_diff AS DOUBLE))
FROM c GROUP BY ALL HAVING count(DISTINCT sign) >= 5
