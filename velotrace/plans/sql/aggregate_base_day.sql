SELECT * FROM {_base_aggregate} WHERE dd = {_latest_day}
