SELECT 'total' AS kpi, NULL::VARCHAR AS dim, count(*) AS n FROM workitem_summary
UNION ALL
SELECT 'completed', NULL, count(*) FROM workitem_summary WHERE stage = 'Done'
UNION ALL
SELECT 'by_stage', stage, count(*) FROM workitem_summary GROUP BY stage
UNION ALL
SELECT 'by_assignee', assignee, count(*) FROM workitem_summary GROUP BY assignee
UNION ALL
SELECT 'open_by_assignee', assignee, count(*) FROM workitem_summary WHERE stage <> 'Done' GROUP BY assignee
