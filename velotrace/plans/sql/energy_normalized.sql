SELECT s.sign, s.dd, s.time, s.energyLevel, m.day_max,
  round_even(CAST(s.energyLevel AS DOUBLE) / nullif(CAST(m.day_max AS DOUBLE), 0) * 100.0 * 10, 0) / 10 AS energy_norm
FROM {_staged} s
JOIN (SELECT dd, max(energyLevel) AS day_max FROM {_staged} GROUP BY dd) m USING (dd)
