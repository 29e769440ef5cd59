SELECT status, sum(story_point) AS story_points, count(*) AS item_count
FROM workitem_updates
WHERE status = 'In-Progress' AND strftime(updateddate, '%Y-%m-%d') BETWEEN '2023-09-14' AND '2023-10-23'
GROUP BY status
