SELECT city, country, dd, rides,
  CAST(sum(rides) OVER (PARTITION BY city, country ORDER BY CAST(dd AS DATE)
    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rides_7d
FROM {_rides_per_city_day}
