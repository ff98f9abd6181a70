-- Trips that meet the trips table's rules (the others are quarantined).
SELECT * FROM {_trips}
WHERE category IS NOT NULL AND energyType IS NOT NULL AND strlen(category) <= 15
  AND strlen(city) <= 25 AND strlen(country) <= 25
