WITH plans AS (
    SELECT * FROM workitem
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updateddate DESC, start_date DESC, due_date DESC, hours DESC) = 1
),
planned_days AS (
    SELECT id, hours, unnest(generate_series(start_date::DATE, due_date::DATE, INTERVAL 1 DAY))::DATE AS work_day
    FROM plans
    WHERE isfinite(hours) AND hours > 0
),
amounts AS (
    SELECT assignee AS login, work_day, id, hours / count(*) OVER (PARTITION BY id) AS planned, 0 AS reported
    FROM planned_days JOIN (SELECT DISTINCT id, assignee FROM workitem_summary) USING (id)
    WHERE isodow(work_day) <= 5 AND assignee IS NOT NULL
    UNION ALL
    SELECT login, try_cast(work_date AS DATE), NULL, 0, hours_worked
    FROM (SELECT DISTINCT * FROM employee_output)
    WHERE login IS NOT NULL AND isfinite(hours_worked) AND regexp_full_match(work_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT login,
       date_trunc('week', work_day)::DATE AS week_start,
       count(DISTINCT id) AS planned_items,
       sum(planned) AS planned_hours,
       sum(reported) AS reported_hours
FROM amounts
WHERE work_day BETWEEN '2023-09-14' AND '2023-10-23'
GROUP BY ALL
