SELECT *, strftime(recorded_at, '%Y-%m-%d') AS date_column, strftime(recorded_at, '%H:%M:%S') AS time_column
FROM managers
