WITH stays AS (
    SELECT projectid,
           status,
           stage,
           lead(updateddate, 1, TIMESTAMP '2023-10-24 14:35:36.784')
               OVER (PARTITION BY id ORDER BY updateddate, update_id) - updateddate AS stay
    FROM (SELECT DISTINCT * FROM workitem_updates WHERE updateddate <= '2023-10-24 14:35:36.784')
),
totals AS (
    SELECT projectid, status, sum(epoch(stay)) / 3600 AS hours
    FROM stays
    WHERE stage IS NULL OR stage NOT IN ('Done', 'Dropped')
    GROUP BY projectid, status
)
SELECT *, hours / nullif(sum(hours) OVER (PARTITION BY projectid), 0) AS share FROM totals
