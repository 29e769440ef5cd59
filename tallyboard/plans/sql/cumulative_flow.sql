WITH calendar AS (
    SELECT unnest(generate_series(DATE '2023-09-14', DATE '2023-10-23', INTERVAL 1 DAY))::DATE AS report_day
),
states AS (
    SELECT report_day, projectid, stage, story_point
    FROM calendar JOIN workitem_updates ON updateddate::DATE <= report_day
    QUALIFY row_number() OVER (PARTITION BY report_day, id ORDER BY updateddate DESC, update_id DESC) = 1
)
SELECT report_day, projectid, stage, count(*) AS item_count, sum(coalesce(story_point, 0)) AS story_points
FROM states
GROUP BY ALL
