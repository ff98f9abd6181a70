SELECT table_name, rows_for_day AS row_count, rows_for_day > 0 AS passed FROM {_daily_counts}
