SELECT plan_name, status, strftime(updateddate, '%Y-%m-%d') AS date_column, count(*) AS item_count
FROM workitem_updates LEFT JOIN tenants USING (tenantid)
WHERE updateddate IS NOT NULL
GROUP BY ALL
