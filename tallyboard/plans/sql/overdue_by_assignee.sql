WITH items AS (
    SELECT * FROM workitem
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updateddate DESC NULLS LAST, stage DESC NULLS LAST, due_date DESC NULLS LAST
    ) = 1
)
SELECT assignee, count(*) AS late_items, min(due_date) AS oldest_due
FROM items LEFT JOIN (SELECT DISTINCT id, assignee FROM workitem_summary) USING (id)
WHERE stage <> 'Done' AND due_date < TIMESTAMP '2023-10-24 14:35:36.784'
GROUP BY assignee
