WITH items AS (
    SELECT id, start_date, due_date FROM workitem
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updateddate DESC NULLS LAST, start_date DESC NULLS LAST, due_date DESC NULLS LAST
    ) = 1
),
held AS (
    SELECT DISTINCT assignee, id, start_date, due_date
    FROM workitem_summary JOIN items USING (id)
    WHERE assignee IS NOT NULL AND stage <> 'Done' AND start_date <= due_date
)
SELECT a.*, count(b.id) AS overlapping_items
FROM held a
LEFT JOIN held b
    ON a.assignee = b.assignee AND a.id <> b.id AND a.start_date <= b.due_date AND b.start_date <= a.due_date
GROUP BY ALL
