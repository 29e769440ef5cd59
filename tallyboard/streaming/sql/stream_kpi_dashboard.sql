WITH items AS (
    SELECT stage, assignee FROM workitem_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updateddate DESC NULLS LAST, update_id DESC) = 1
)
SELECT 'total' AS kpi, NULL::VARCHAR AS dim, count(*) AS n FROM items
UNION ALL
SELECT 'completed', NULL, count(*) FROM items WHERE stage = 'Done'
UNION ALL
SELECT 'by_stage', stage, count(*) FROM items GROUP BY stage
UNION ALL
SELECT 'by_assignee', assignee, count(*) FROM items GROUP BY assignee
UNION ALL
SELECT 'open_by_assignee', assignee, count(*) FROM items WHERE stage <> 'Done' GROUP BY assignee
