WITH days AS (SELECT dd, count(*) AS delivered FROM scooter_pings GROUP BY dd),
s AS (SELECT dd, count(*) AS n FROM {_staged} GROUP BY dd),
t AS (SELECT dd, count(*) AS n FROM {_trips} GROUP BY dd),
w AS (SELECT dd, count(*) AS n FROM {_trips_written} GROUP BY dd),
a AS (SELECT dd, sum(trips_num) AS n FROM {_trips_aggregate} GROUP BY dd),
c AS (
  SELECT days.dd, delivered, coalesce(s.n, 0) AS staged, coalesce(t.n, 0) AS trips_derived,
    coalesce(w.n, 0) AS trips_stored, CAST(coalesce(a.n, 0) AS BIGINT) AS trips_aggregated
  FROM days LEFT JOIN s USING (dd) LEFT JOIN t USING (dd) LEFT JOIN w USING (dd) LEFT JOIN a USING (dd)
)
SELECT dd, delivered, staged, delivered - staged AS rejected, trips_derived, trips_stored,
  trips_derived - trips_stored AS trips_rejected, trips_aggregated, trips_aggregated = trips_stored AS balanced
FROM c
