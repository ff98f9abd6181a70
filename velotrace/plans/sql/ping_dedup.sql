SELECT DISTINCT * FROM scooter_pings
