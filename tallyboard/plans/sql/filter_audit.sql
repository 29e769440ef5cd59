SELECT 'updates_day' AS slice_name,
       count(*) AS rows_before,
       count(*) FILTER (updateddate::DATE = '2023-10-23') AS rows_after,
       count(*) - count(updateddate) AS rows_undated
FROM workitem_updates
UNION ALL
SELECT 'updates_range', count(*), count(*) FILTER (updateddate::DATE BETWEEN '2023-09-14' AND '2023-10-23'),
       count(*) - count(updateddate)
FROM workitem_updates
UNION ALL
SELECT 'managers_day', count(*), count(*) FILTER (recorded_at::DATE = '2023-09-14'),
       count(*) - count(recorded_at)
FROM managers
