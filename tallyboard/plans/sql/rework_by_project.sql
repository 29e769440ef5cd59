WITH paired AS (
    SELECT *,
           lag(stage) OVER history AS old_stage,
           lag(assignee) OVER history AS old_assignee,
           lag(story_point) OVER history AS old_points
    FROM (SELECT DISTINCT * FROM workitem_updates WHERE updateddate IS NOT NULL)
    WINDOW history AS (PARTITION BY id ORDER BY updateddate, update_id)
)
SELECT projectid,
       count(*) FILTER (old_stage = 'Done' AND stage <> 'Done') AS reopenings,
       count(*) FILTER (old_assignee <> assignee) AS reassignments,
       count(*) FILTER (old_points <> story_point) AS reestimates,
       coalesce(sum(story_point - old_points) FILTER (old_points <> story_point), 0) AS points_added
FROM paired
GROUP BY projectid
