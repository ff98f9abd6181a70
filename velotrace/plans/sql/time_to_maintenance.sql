WITH m AS (
  SELECT sign, model, end_time, lead(start_time) OVER (PARTITION BY sign ORDER BY end_time) AS stopped
  FROM {trips_cross_midnight} WHERE type = 'maintenance' AND sign <> 'XX0000000'
), r AS (
  SELECT coalesce(model, chr(0)) AS model, stopped,
    CAST(floor((coalesce(stopped, (SELECT max(time) FROM {_staged} s WHERE s.sign = m.sign)) - end_time) / 3600.0) AS BIGINT) AS hours
  FROM m
), h AS (
  SELECT e.model, e.hours, (SELECT count(*) FROM r WHERE r.model = e.model AND r.hours >= e.hours) AS at_risk, count(*) AS stops
  FROM r e WHERE stopped IS NOT NULL GROUP BY e.model, e.hours
)
SELECT nullif(model, chr(0)) AS model, hours, at_risk, stops,
  (SELECT product(1 - b.stops / b.at_risk) FROM h b WHERE b.model = h.model AND b.hours <= h.hours) AS share_running
FROM h
