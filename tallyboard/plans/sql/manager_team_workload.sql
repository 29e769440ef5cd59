WITH newest AS (
    SELECT * FROM managers
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY recorded_at DESC NULLS LAST, manager_name DESC NULLS LAST
    ) = 1
)
SELECT manager_id, manager_name,
       count(DISTINCT assignee) AS assignees,
       count(*) AS total_items,
       count(*) FILTER (stage = 'Done') AS completed_items,
       count(*) FILTER (stage <> 'Done') AS open_items
FROM workitem_summary
LEFT JOIN employees ON login = assignee
LEFT JOIN newest ON newest.id = manager_id
GROUP BY manager_id, manager_name
