SELECT *
FROM managers
JOIN employee_output USING (id)
JOIN manager_ranks USING (id)
JOIN rank_levels USING (rank_no)
