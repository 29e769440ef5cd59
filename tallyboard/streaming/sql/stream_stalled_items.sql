WITH items AS (
    SELECT *, epoch_us(max(updateddate) OVER ()) - epoch_us(updateddate) AS idle_microseconds
    FROM workitem_updates
    WHERE updateddate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updateddate DESC, update_id DESC) = 1
)
SELECT id, projectid, assignee, updateddate, (idle_microseconds // 86400000000)::INTEGER AS idle_days
FROM items
WHERE status = 'In-Progress' AND idle_days >= 14
