SELECT * FROM {_trips_aggregate} WHERE dd = {_latest_day}
