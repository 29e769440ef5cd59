WITH anchors AS (
    SELECT DISTINCT unnest(
        generate_series(started - INTERVAL 1 HOUR, started + INTERVAL 45 MINUTE, INTERVAL 15 MINUTE)
    ) AS anchor
    FROM (SELECT DISTINCT date_trunc('hour', updateddate) AS started FROM workitem_updates)
)
SELECT anchor, status, sum(story_point) AS story_points, count(*) AS status_count, sum(hours) AS estimated_time
FROM anchors JOIN workitem_updates ON updateddate BETWEEN anchor AND anchor + INTERVAL 1 HOUR
GROUP BY ALL
