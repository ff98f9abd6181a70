SELECT sign, dd, city, country, time AS last_time, energyLevel, lat, lng FROM (
  SELECT *, row_number() OVER (PARTITION BY sign, dd
    ORDER BY time DESC, energyLevel DESC, lat DESC, lng DESC) AS rn
  FROM {_staged}
) WHERE rn = 1 AND energyLevel < 20
