SELECT *
FROM workitem_updates
WHERE updateddate BETWEEN TIMESTAMP '2023-10-24 13:35:36.784' AND TIMESTAMP '2023-10-24 14:35:36.784'
