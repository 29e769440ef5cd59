WITH saves AS (
    SELECT *, lag(updateddate) OVER (PARTITION BY updatedby ORDER BY updateddate, update_id) AS saved_before
    FROM (SELECT DISTINCT * FROM workitem_updates WHERE updatedby IS NOT NULL AND updateddate IS NOT NULL)
),
numbered AS (
    SELECT *,
           count(*) FILTER (updateddate > saved_before + INTERVAL 30 MINUTE)
               OVER (PARTITION BY updatedby ORDER BY updateddate, update_id) AS session_no
    FROM saves
)
SELECT updatedby, min(updateddate) AS session_start, max(updateddate) AS session_end, count(*) AS saves
FROM numbered
GROUP BY updatedby, session_no
