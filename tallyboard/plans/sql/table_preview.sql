SELECT * FROM workitem_updates ORDER BY update_id LIMIT 20
