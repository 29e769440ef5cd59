SELECT assignee, count(*) AS openWorkitemByAssignee
FROM workitem_summary
WHERE stage <> 'Done'
GROUP BY assignee
