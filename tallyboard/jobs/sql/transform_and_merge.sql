SELECT * FROM workitem_summary
UNION
SELECT id, tenantid, projectid, stage, coalesce(updatedby, createdby) FROM workitem
