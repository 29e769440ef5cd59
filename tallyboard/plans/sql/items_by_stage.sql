SELECT stage, count(*) AS workitemsByStatus FROM workitem_summary GROUP BY stage
