SELECT plan_name,
       count(*) AS item_count,
       count(DISTINCT id) AS distinct_items,
       count(DISTINCT tenantid) AS distinct_tenants
FROM workitem_updates LEFT JOIN tenants USING (tenantid)
WHERE status = 'In-Progress'
GROUP BY plan_name
