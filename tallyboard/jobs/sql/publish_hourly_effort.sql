SELECT status,
       strftime(updateddate, '%H:%M:%S') AS time_column,
       strftime(updateddate, '%Y-%m-%d') AS date_column,
       sum(story_point) AS story_points,
       count(*) AS status_count,
       sum(hours) AS estimated_time
FROM workitem_updates
WHERE updateddate BETWEEN TIMESTAMP '2023-10-24 14:35:00.784' AND TIMESTAMP '2023-10-24 14:59:59.784'
GROUP BY ALL
