WITH after_output AS (SELECT id FROM managers JOIN employee_output USING (id)),
after_ranks AS (SELECT rank_no FROM after_output JOIN manager_ranks USING (id)),
incoming AS (
    SELECT 1 AS step_no, (SELECT count(*) FROM employee_output o WHERE o.id = c.id) AS partners
    FROM managers c
    UNION ALL
    SELECT 2, (SELECT count(*) FROM manager_ranks r WHERE r.id = c.id) FROM after_output c
    UNION ALL
    SELECT 3, (SELECT count(*) FROM rank_levels l WHERE l.rank_no = c.rank_no) FROM after_ranks c
)
SELECT step_no, right_table,
       count(partners) AS rows_in,
       coalesce(sum(partners), 0)::BIGINT AS rows_out,
       count(*) FILTER (partners = 0) AS rows_unmatched,
       count(*) FILTER (partners > 1) AS rows_multiplied
FROM (VALUES (1, 'employee_output'), (2, 'manager_ranks'), (3, 'rank_levels')) steps (step_no, right_table)
LEFT JOIN incoming USING (step_no)
GROUP BY step_no, right_table
