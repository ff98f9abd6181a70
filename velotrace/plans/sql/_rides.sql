SELECT * FROM {_trips} WHERE type = 'ride'
