WITH versions AS (
    SELECT * FROM managers
    QUALIFY row_number() OVER (
        PARTITION BY id, recorded_at ORDER BY department DESC NULLS LAST, manager_name DESC NULLS LAST
    ) = 1
),
periods AS (
    SELECT *,
           CASE WHEN row_number() OVER history = 1 THEN TIMESTAMP '-infinity' ELSE recorded_at END AS since,
           lead(recorded_at, 1, TIMESTAMP 'infinity') OVER history AS until
    FROM versions
    WINDOW history AS (PARTITION BY id ORDER BY recorded_at NULLS FIRST)
)
SELECT update_id, saves.id, status, story_point, hours,
       updateddate::DATE AS report_day,
       date_trunc('week', updateddate)::DATE AS week_start,
       tenantid, plan_name, assignee, employee_name, manager_id, manager_name, department
FROM (SELECT DISTINCT * FROM workitem_updates) saves
LEFT JOIN tenants USING (tenantid)
LEFT JOIN employees ON login = assignee
LEFT JOIN periods ON periods.id = manager_id AND updateddate >= since AND updateddate < until
