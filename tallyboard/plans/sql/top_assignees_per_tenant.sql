SELECT tenantid,
       row_number() OVER (PARTITION BY tenantid ORDER BY count(*) DESC, assignee)::INTEGER AS place,
       assignee,
       count(*) AS open_items,
       count(*) / sum(count(*)) OVER (PARTITION BY tenantid) AS share
FROM workitem_summary
WHERE stage <> 'Done' AND assignee IS NOT NULL
GROUP BY tenantid, assignee
QUALIFY place <= 5
