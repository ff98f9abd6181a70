WITH p AS (
  SELECT r.city, r.country, CAST(r.rides AS DOUBLE) AS y, CAST(w.temperature_avg AS DOUBLE) AS t,
    CAST(w.rain AS DOUBLE) AS r, CAST(w.humidity AS DOUBLE) AS h
  FROM {_rides_per_city_day} r JOIN {_single_weather} w USING (dd, city, country)
)
SELECT city, country, count(*) AS days,
  CASE WHEN count(*) >= 2 THEN covar_samp(y, t) / nullif(stddev_samp(y) * stddev_samp(t), 0) END AS r_temperature,
  CASE WHEN count(*) >= 2 THEN covar_samp(y, r) / nullif(stddev_samp(y) * stddev_samp(r), 0) END AS r_rain,
  CASE WHEN count(*) >= 2 THEN covar_samp(y, h) / nullif(stddev_samp(y) * stddev_samp(h), 0) END AS r_humidity
FROM p GROUP BY city, country
