WITH scoped AS (
    SELECT 'project' AS scope, tenantid, projectid, id, stage, assignee FROM workitem_summary
    UNION ALL SELECT 'tenant', tenantid, NULL, id, stage, assignee FROM workitem_summary
    UNION ALL SELECT 'all', NULL, NULL, id, stage, assignee FROM workitem_summary
    UNION ALL SELECT 'all', NULL, NULL, NULL, NULL, NULL
)
SELECT scope, tenantid, projectid,
       count(id) AS total_items,
       count(*) FILTER (stage = 'Done') AS completed_items,
       count(*) FILTER (stage <> 'Done') AS open_items,
       count(DISTINCT assignee) AS assignees,
       completed_items / nullif(total_items, 0) AS completion_rate
FROM scoped
GROUP BY scope, tenantid, projectid
