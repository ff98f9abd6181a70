SELECT * FROM {_trips_written} WHERE dd = {_latest_day}
