SELECT createddate, name, description, status, count(*) AS item_count
FROM workitem_updates
WHERE status = 'In-Progress'
GROUP BY ALL
