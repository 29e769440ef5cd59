WITH stored AS (
    SELECT 'workitem' AS table_name, tenantid, id FROM workitem
    UNION ALL SELECT 'workitem_updates', tenantid, id FROM workitem_updates
    UNION ALL SELECT 'workitem_archive', tenantid, id FROM workitem_archive
    UNION ALL SELECT 'workitem_summary', tenantid, id FROM workitem_summary
)
SELECT table_name,
       tenantid,
       count(*) FILTER (leaves) AS exported_rows,
       count(DISTINCT id) FILTER (leaves) AS exported_items,
       count(*) FILTER (NOT leaves) AS kept_rows,
       count(DISTINCT id) FILTER (NOT leaves) AS kept_items
FROM (SELECT *, tenantid IN (SELECT tenantid FROM tenants WHERE plan_name = 'free') AS leaves FROM stored)
GROUP BY ALL
