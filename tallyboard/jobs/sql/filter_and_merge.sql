SELECT * FROM workitem_archive UNION SELECT * FROM workitem_updates WHERE id = '28'
