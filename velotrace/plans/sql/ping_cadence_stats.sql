SELECT sign, dd, count(*) AS gaps, min(time_diff) AS min_gap,
  quantile_disc(time_diff, 0.5) AS median_gap, max(time_diff) AS max_gap
FROM {_deltas}
WHERE time_diff IS NOT NULL
GROUP BY sign, dd
