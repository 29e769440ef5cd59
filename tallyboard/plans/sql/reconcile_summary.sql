WITH items AS (
    SELECT id, stage FROM workitem
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updateddate DESC NULLS LAST, stage DESC NULLS LAST) = 1
)
SELECT coalesce(i.id, s.id) AS id,
       CASE
           WHEN count(s.id) = 0 THEN 'missing_in_summary'
           WHEN count(i.id) = 0 THEN 'missing_in_workitem'
           WHEN bool_or(i.stage IS DISTINCT FROM s.stage) THEN 'stage_differs'
       END AS problem,
       i.stage AS stored_stage,
       count(s.id) AS summary_rows
FROM items i FULL JOIN workitem_summary s ON i.id = s.id
GROUP BY 1, 3
HAVING problem IS NOT NULL
