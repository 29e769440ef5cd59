WITH months AS (
    SELECT id, work_date[1:7] AS work_month,
           count(*) AS entries,
           count(DISTINCT login) AS people,
           sum(coalesce(hours_worked, 0)) AS hours_worked
    FROM (SELECT DISTINCT * FROM employee_output)
    WHERE id IN (SELECT id FROM managers)
      AND regexp_full_match(work_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(work_date AS DATE) >= DATE '0001-01-01'
    GROUP BY ALL
)
SELECT *, sum(hours_worked) OVER (PARTITION BY id ORDER BY work_month) AS hours_to_date FROM months
