SELECT tenantid, entry.key AS field_name, entry.value AS field_value,
       count(*) AS item_count,
       count(*) FILTER (stage = 'Done') AS completed_items,
       sum(story_point) AS story_points
FROM (SELECT tenantid, stage, story_point, unnest(map_entries(customfields)) AS entry FROM workitem)
GROUP BY ALL
