WITH saves AS (
    SELECT DISTINCT * FROM workitem_updates WHERE updateddate IS NOT NULL
),
fields AS (
    SELECT update_id, id, updatedby, updateddate,
           unnest(['name', 'description', 'status', 'stage', 'assignee', 'story_point', 'hours']) AS column_name,
           unnest([name, description, status, stage, assignee, NULL, NULL]) AS new_text,
           unnest([NULL, NULL, NULL, NULL, NULL, story_point, hours]) AS new_number
    FROM saves
)
SELECT update_id, column_name, id,
       lag(update_id) OVER history AS previous_update_id,
       updatedby, updateddate,
       lag(new_text) OVER history AS old_text, new_text,
       lag(new_number) OVER history AS old_number, new_number
FROM fields
WINDOW history AS (PARTITION BY id, column_name ORDER BY updateddate, update_id)
QUALIFY previous_update_id IS NOT NULL
    AND (old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number)
