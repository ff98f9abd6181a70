SELECT * FROM {_trips}
