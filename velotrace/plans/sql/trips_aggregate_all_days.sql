SELECT * FROM {_trips_aggregate}
