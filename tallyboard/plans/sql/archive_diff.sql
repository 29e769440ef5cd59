WITH compared AS (
    SELECT update_id,
           concat_ws(
               ',',
               max('id') FILTER (u.id IS DISTINCT FROM a.id),
               max('tenantid') FILTER (u.tenantid IS DISTINCT FROM a.tenantid),
               max('projectid') FILTER (u.projectid IS DISTINCT FROM a.projectid),
               max('name') FILTER (u.name IS DISTINCT FROM a.name),
               max('description') FILTER (u.description IS DISTINCT FROM a.description),
               max('status') FILTER (u.status IS DISTINCT FROM a.status),
               max('stage') FILTER (u.stage IS DISTINCT FROM a.stage),
               max('assignee') FILTER (u.assignee IS DISTINCT FROM a.assignee),
               max('story_point') FILTER (u.story_point IS DISTINCT FROM a.story_point),
               max('hours') FILTER (u.hours IS DISTINCT FROM a.hours),
               max('createddate') FILTER (u.createddate IS DISTINCT FROM a.createddate),
               max('updatedby') FILTER (u.updatedby IS DISTINCT FROM a.updatedby),
               max('updateddate') FILTER (u.updateddate IS DISTINCT FROM a.updateddate),
               max('loaded_at') FILTER (u.loaded_at IS DISTINCT FROM a.loaded_at)
           ) AS changed_columns
    FROM workitem_updates u JOIN workitem_archive a USING (update_id)
    GROUP BY update_id
)
SELECT update_id, 'changed' AS difference, changed_columns FROM compared WHERE changed_columns <> ''
UNION
SELECT update_id, 'only_updates', NULL FROM workitem_updates ANTI JOIN workitem_archive USING (update_id)
UNION
SELECT update_id, 'only_archive', NULL FROM workitem_archive ANTI JOIN workitem_updates USING (update_id)
