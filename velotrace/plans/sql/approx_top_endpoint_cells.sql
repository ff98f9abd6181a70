WITH c AS (
  SELECT city, country, kind, cell_lat, cell_lng, count(*) AS rides FROM {_endpoint_cells} GROUP BY ALL
), t AS (SELECT city, country, kind, sum(rides) AS n FROM c GROUP BY ALL)
SELECT city, country, kind, cell_lat, cell_lng, rides AS rides_approx
FROM c JOIN t USING (city, country, kind)
WHERE rides >= n * 0.01
