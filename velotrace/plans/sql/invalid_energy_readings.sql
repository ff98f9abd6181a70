SELECT DISTINCT src_file, src_line, sign, dd, time, energyLevel
FROM scooter_pings
WHERE energyLevel IS NULL OR energyLevel < 0 OR energyLevel > 100
