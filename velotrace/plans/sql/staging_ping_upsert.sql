SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sign, time ORDER BY src_file DESC, src_line DESC) AS rn
  FROM (SELECT DISTINCT * FROM {_staged})
) WHERE rn = 1
