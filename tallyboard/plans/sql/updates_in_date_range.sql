SELECT *, strftime(updateddate, '%Y-%m-%d') AS date_column, strftime(updateddate, '%H:%M:%S') AS time_column
FROM workitem_updates
WHERE date_column BETWEEN '2023-09-14' AND '2023-10-23'
