SELECT status, strftime(updateddate, '%Y-%m-%d') AS date_column, count(*) AS item_count
FROM workitem_updates
WHERE date_column BETWEEN '2023-09-14' AND '2023-10-23'
GROUP BY ALL
