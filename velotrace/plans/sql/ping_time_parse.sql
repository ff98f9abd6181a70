SELECT sign, time, make_timestamp(CAST(time AS BIGINT) * 1000000) AS time_parsed,
  strftime(make_timestamp(CAST(time AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS time_text
FROM scooter_pings
