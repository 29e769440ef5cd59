WITH events AS (
    SELECT projectid, min(least(createddate, updateddate)) AS moment, 1 AS change
    FROM workitem_updates
    GROUP BY projectid, id
    UNION ALL
    SELECT projectid, min(updateddate), -1
    FROM workitem_updates
    WHERE stage = 'Done'
    GROUP BY projectid, id
)
SELECT projectid,
       date_trunc('week', moment)::DATE AS week_start,
       count(*) FILTER (change = 1) AS created_items,
       count(*) FILTER (change = -1) AS completed_items,
       (sum(sum(change)) OVER (PARTITION BY projectid ORDER BY week_start))::BIGINT AS backlog
FROM events
WHERE moment IS NOT NULL
GROUP BY projectid, week_start
