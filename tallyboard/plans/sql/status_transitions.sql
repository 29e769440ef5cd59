WITH saves AS (SELECT DISTINCT * FROM workitem_updates WHERE updateddate IS NOT NULL),
entries AS (
    SELECT * FROM saves
    WINDOW history AS (PARTITION BY id ORDER BY updateddate, update_id)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
),
moved AS (
    SELECT tenantid, lag(status) OVER stays AS from_status, status AS to_status,
           (epoch_us(updateddate) - epoch_us(lag(updateddate) OVER stays)) / 3.6e9 AS wait
    FROM entries
    WINDOW stays AS (PARTITION BY id ORDER BY updateddate, update_id)
)
SELECT tenantid, from_status, to_status,
       count(*) AS moves, avg(wait) AS mean_wait_hours, max(wait) AS max_wait_hours
FROM moved
WHERE wait IS NOT NULL
GROUP BY ALL
