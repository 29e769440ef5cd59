WITH completions AS (
    SELECT * FROM workitem_updates
    WHERE stage = 'Done' AND updateddate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updateddate, update_id) = 1
),
weekly AS (
    SELECT projectid, date_trunc('week', updateddate)::DATE AS week_start,
           count(*) AS completed_items, sum(coalesce(story_point, 0)) AS story_points
    FROM completions
    GROUP BY ALL
)
SELECT this.*, sum(recent.story_points) / 4 AS four_week_mean
FROM weekly this
JOIN weekly recent
    ON recent.projectid = this.projectid AND recent.week_start BETWEEN this.week_start - 21 AND this.week_start
GROUP BY ALL
