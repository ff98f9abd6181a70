SELECT sign, dd, time, energyLevel, lat, lng, type FROM {_classified}
