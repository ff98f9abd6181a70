WITH p AS (SELECT * FROM {_endpoint_cells}), c AS (
  SELECT city, country, kind, cell_lat, cell_lng, count(*) AS rides FROM p
  GROUP BY ALL
)
SELECT city, country, kind, CAST(rank AS INT) AS rank, cell_lat, cell_lng, rides FROM (
  SELECT *, row_number() OVER (PARTITION BY city, country, kind
    ORDER BY rides DESC, cell_lat, cell_lng) AS rank FROM c
) WHERE rank <= 10
