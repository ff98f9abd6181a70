WITH RECURSIVE busy AS (
  SELECT city, country, cell_lat, cell_lng, count(*) AS points
  FROM {_endpoint_cells} GROUP BY city, country, cell_lat, cell_lng HAVING count(*) >= 20
), edges AS (
  SELECT a.city, a.country, a.cell_lat AS al, a.cell_lng AS ag, b.cell_lat AS bl, b.cell_lng AS bg
  FROM busy a JOIN busy b ON a.city = b.city AND a.country = b.country
    AND abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lng - b.cell_lng) <= 1
), reach(city, country, sl, sg, tl, tg) AS (
  SELECT city, country, cell_lat, cell_lng, cell_lat, cell_lng FROM busy
  UNION
  SELECT r.city, r.country, r.sl, r.sg, e.bl, e.bg
  FROM reach r JOIN edges e ON r.city = e.city AND r.country = e.country AND r.tl = e.al AND r.tg = e.ag
), zone AS (
  SELECT city, country, sl AS cell_lat, sg AS cell_lng, min((tl, tg)) AS z FROM reach GROUP BY ALL
)
SELECT b.city, b.country, b.cell_lat, b.cell_lng, b.points, z[1] AS zone_lat, z[2] AS zone_lng
FROM busy b JOIN zone USING (city, country, cell_lat, cell_lng)
