SELECT sign, city, country, time AS last_time, energyLevel, lat, lng, dd AS last_dd FROM (
  SELECT *, row_number() OVER (PARTITION BY sign
    ORDER BY time DESC, energyLevel DESC, lat DESC, lng DESC, city DESC, country DESC, dd DESC) AS rn
  FROM {_staged}
) WHERE rn = 1
