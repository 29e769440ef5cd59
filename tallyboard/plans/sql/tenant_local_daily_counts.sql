WITH zones AS (
    SELECT tenantid, time_zone
    FROM tenants
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
)
SELECT tenantid,
       timezone(coalesce(time_zone, 'UTC'), timezone('UTC', updateddate))::DATE AS local_day,
       status,
       count(*) AS item_count
FROM workitem_updates LEFT JOIN zones USING (tenantid)
WHERE local_day BETWEEN '2023-09-14' AND '2023-10-23'
GROUP BY ALL
