WITH s AS {_staged},
c AS (
  SELECT city, country, avg(CAST(lat AS DOUBLE)) AS clat, avg(CAST(lng AS DOUBLE)) AS clng
  FROM s WHERE NOT (lat = 0 AND lng = 0) GROUP BY city, country
)
SELECT DISTINCT src_file, src_line, sign, city, lat, lng, kind FROM (
  SELECT s.*, CASE
      WHEN lat = 0 AND lng = 0 THEN 'zero'
      WHEN abs(CAST(lat AS DOUBLE) - clat) > 0.5 OR abs(CAST(lng AS DOUBLE) - clng) > 0.5 THEN 'far'
    END AS kind
  FROM s LEFT JOIN c USING (city, country)
) WHERE kind IS NOT NULL
