WITH incoming AS (
    SELECT * EXCLUDE (update_id, assignee, loaded_at),
           id AS workitemid,
           false AS overdue,
           first(updatedby) OVER (PARTITION BY id ORDER BY updateddate NULLS FIRST, update_id) AS createdby
    FROM workitem_updates
    WHERE id NOT IN (SELECT id FROM workitem)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updateddate DESC NULLS LAST, update_id DESC) = 1
)
SELECT * REPLACE (to_json(map_from_entries(list_sort(map_entries(customfields))))::VARCHAR AS customfields),
       'stored' AS outcome
FROM workitem
UNION ALL BY NAME
SELECT *, CASE WHEN createdby IS NULL THEN 'rejected' ELSE 'stored' END AS outcome FROM incoming
