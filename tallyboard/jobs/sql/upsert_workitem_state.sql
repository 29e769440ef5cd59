WITH newest AS (
    SELECT id, projectid, status, stage, story_point, hours, updateddate FROM workitem_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updateddate DESC NULLS LAST, update_id DESC) = 1
),
items AS (
    SELECT *, EXISTS (
        SELECT 1 FROM newest n
        WHERE n.id = w.id AND coalesce(w.updateddate, '-infinity') < n.updateddate
    ) AS is_stale
    FROM workitem w
)
SELECT id, projectid, status, stage, story_point, hours, updateddate, logged_time FROM items WHERE NOT is_stale
UNION ALL
SELECT newest.*, logged_time FROM items JOIN newest ON items.id = newest.id WHERE is_stale
UNION ALL
SELECT *, NULL FROM newest ANTI JOIN workitem USING (id)
