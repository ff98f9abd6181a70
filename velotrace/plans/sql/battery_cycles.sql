WITH s AS (
  SELECT * FROM {_staged} WHERE energyLevel BETWEEN 0 AND 100 AND NOT (lat = 0 AND lng = 0)
), d AS (
  SELECT sign, time, lat, lng,
    lag(lat) OVER w AS start_lat, lag(lng) OVER w AS start_lng,
    time - lag(time) OVER w AS seconds, energyLevel - lag(energyLevel) OVER w AS gain,
    greatest(abs(CAST(lat AS DOUBLE) - lag(CAST(lat AS DOUBLE)) OVER w),
             abs(CAST(lng AS DOUBLE) - lag(CAST(lng AS DOUBLE)) OVER w)) AS moved
  FROM s WINDOW w AS (PARTITION BY sign ORDER BY time, energyLevel, lat, lng)
), t AS (
  SELECT *, seconds < 18000 AND moved >= 0.0005 AND gain <= 0 AS ride, gain >= 10 AS recharge
  FROM d WHERE seconds >= 150
), n AS (
  SELECT *, count(*) FILTER (recharge) OVER (PARTITION BY sign ORDER BY time) AS cycle,
    count(*) FILTER (recharge) OVER (PARTITION BY sign) AS recharges,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(CAST(lat AS DOUBLE) - start_lat) / 2), 2)
      + cos(radians(CAST(start_lat AS DOUBLE))) * cos(radians(CAST(lat AS DOUBLE)))
        * pow(sin(radians(CAST(lng AS DOUBLE) - start_lng) / 2), 2)))) AS km
  FROM t
)
SELECT sign, CAST(cycle AS INT) AS cycle, count(*) AS rides, sum(seconds) / 60.0 AS ride_minutes, sum(km) AS ride_km,
  CAST(-sum(gain) AS DOUBLE) AS energy_used, sum(km) / nullif(-sum(gain), 0) AS km_per_point,
  cycle > 0 AND cycle < recharges AS complete
FROM n WHERE ride GROUP BY sign, cycle, recharges
