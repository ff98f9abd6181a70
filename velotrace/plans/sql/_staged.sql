-- Delivered pings that meet the staging constraints (required columns present, texts within
-- their declared UTF-8 byte widths); repeats kept.
SELECT *
FROM scooter_pings
WHERE city IS NOT NULL AND country IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
  AND sign IS NOT NULL AND energyLevel IS NOT NULL AND time IS NOT NULL
  AND yyyy IS NOT NULL AND mm IS NOT NULL AND dd IS NOT NULL
  AND coalesce(strlen(city) <= 50, true) AND coalesce(strlen(country) <= 50, true)
  AND coalesce(strlen(lastActivity) <= 50, true) AND coalesce(strlen(category) <= 20, true)
  AND coalesce(strlen(mm) <= 7, true) AND coalesce(strlen(yyyy) <= 4, true)
  AND coalesce(strlen(sign) <= 10, true) AND coalesce(strlen(model) <= 10, true)
  AND coalesce(strlen(code) <= 10, true) AND coalesce(strlen(energyType) <= 10, true)
  AND coalesce(strlen(manufacturer) <= 10, true) AND coalesce(strlen(provider) <= 10, true)
  AND coalesce(strlen(dd) <= 10, true)
