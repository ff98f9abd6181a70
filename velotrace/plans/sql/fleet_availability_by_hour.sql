SELECT city, country, dd, CAST(floor((time % 86400) / 3600) AS INT) AS hour,
  count(DISTINCT sign) AS vehicles, count(*) AS pings, avg(CAST(energyLevel AS DOUBLE)) AS avg_energy
FROM {_staged}
GROUP BY ALL
