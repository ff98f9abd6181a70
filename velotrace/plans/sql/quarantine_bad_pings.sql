SELECT DISTINCT src_file, src_line, sign, dd,
  CASE
    WHEN city IS NULL OR country IS NULL OR lat IS NULL OR lng IS NULL OR sign IS NULL
      OR energyLevel IS NULL OR time IS NULL OR yyyy IS NULL OR mm IS NULL OR dd IS NULL
    THEN 'null'
    ELSE 'width'
  END AS reason
FROM scooter_pings
WHERE (src_file, src_line) NOT IN (SELECT (src_file, src_line) FROM {_staged})
