SELECT sign, dd, time, energyLevel, lat, lng, time_diff, energyLevel_diff, lat_diff, lng_diff
FROM {_deltas}
