SELECT strftime(updateddate, '%Y-%m-%d') AS date_column, date_trunc('hour', updateddate) AS hour_start, status,
       sum(story_point) AS story_points, count(*) AS status_count, sum(hours) AS estimated_time
FROM workitem_updates
WHERE updateddate IS NOT NULL
GROUP BY ALL
