WITH broken AS (
    SELECT 'parentid' AS column_name, parentid AS missing_value FROM workitem
    WHERE parentid NOT IN (SELECT id FROM workitem)
    UNION ALL
    SELECT 'tenantid', tenantid FROM workitem WHERE tenantid NOT IN (SELECT tenantid FROM tenants)
    UNION ALL
    SELECT 'createdby', createdby FROM workitem WHERE createdby NOT IN (SELECT login FROM employees)
    UNION ALL
    SELECT 'updatedby', updatedby FROM workitem WHERE updatedby NOT IN (SELECT login FROM employees)
    UNION ALL
    SELECT 'assignee', assignee FROM workitem_summary WHERE assignee NOT IN (SELECT login FROM employees)
)
SELECT *, count(*) AS row_count FROM broken WHERE missing_value IS NOT NULL GROUP BY ALL
