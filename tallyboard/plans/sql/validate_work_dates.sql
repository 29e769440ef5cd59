SELECT output_id, work_date,
       coalesce(
           regexp_full_match(work_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND try_cast(work_date AS DATE) >= DATE '0001-01-01',
           false
       ) AS is_valid,
       CASE WHEN is_valid THEN try_cast(work_date AS DATE) END AS work_day
FROM employee_output
