WITH RECURSIVE bosses AS (
    SELECT id, reports_to FROM managers
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY recorded_at DESC NULLS LAST, reports_to DESC NULLS LAST
    ) = 1
),
members AS (
    SELECT id AS top, id FROM bosses
    UNION
    SELECT top, bosses.id FROM members JOIN bosses ON bosses.reports_to = members.id
)
SELECT top AS id,
       count(DISTINCT members.id) AS org_managers,
       count(DISTINCT login) AS org_employees,
       count(assignee) AS open_items
FROM members
LEFT JOIN employees ON manager_id = members.id
LEFT JOIN workitem_summary ON assignee = login AND stage <> 'Done'
GROUP BY top
