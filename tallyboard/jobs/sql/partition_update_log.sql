SELECT loaded_at::DATE AS arrival_day,
       count(*) AS row_count,
       count(*) - count(updateddate) AS undated_rows,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT id) AS items,
       min(updateddate) AS first_updated,
       max(updateddate) AS last_updated
FROM workitem_updates
GROUP BY ALL
