SELECT id, tenantid, projectid, stage, assignee, updateddate,
       count(DISTINCT update_id) OVER (PARTITION BY id) AS versions
FROM workitem_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updateddate DESC NULLS LAST, update_id DESC) = 1
