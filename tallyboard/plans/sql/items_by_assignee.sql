SELECT assignee, count(*) AS totalWorkitemByAssignee FROM workitem_summary GROUP BY assignee
