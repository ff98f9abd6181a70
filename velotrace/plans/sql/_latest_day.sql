SELECT max(dd) FROM {_staged}
