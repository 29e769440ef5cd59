WITH checked AS (
    SELECT tenantid,
           id,
           progress NOT BETWEEN 0 AND 100 AS progress_out_of_range,
           hours < 0 OR story_point < 0 AS negative_estimate,
           due_date < start_date AS due_before_start,
           updateddate < createddate AS updated_before_created,
           logged_time > 0 AND time_entry_count = 0 AS time_without_bookings,
           parentid = id AS own_parent
    FROM workitem
)
SELECT tenantid, rule, count(*) AS row_count, min(id) AS example_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (tenantid, id)) INTO NAME rule VALUE is_broken)
WHERE is_broken
GROUP BY tenantid, rule
