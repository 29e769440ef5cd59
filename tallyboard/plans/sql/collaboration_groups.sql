WITH RECURSIVE held AS (SELECT DISTINCT id, assignee FROM workitem_updates WHERE assignee IS NOT NULL),
links AS (SELECT DISTINCT a.assignee, b.assignee AS colleague FROM held a JOIN held b USING (id)),
-- Only someone who comes before all their direct colleagues can be the first of a group.
reached AS (
    SELECT assignee, assignee AS origin FROM links GROUP BY assignee HAVING assignee = min(colleague)
    UNION
    SELECT colleague, origin FROM reached JOIN links USING (assignee) WHERE origin < colleague
)
SELECT assignee, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY assignee
