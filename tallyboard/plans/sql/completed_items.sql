SELECT count(*) AS item_count FROM workitem_summary WHERE stage = 'Done'
