SELECT DISTINCT * REPLACE (
    to_json(map_from_entries(list_sort(map_entries(customfields))))::VARCHAR AS customfields
)
FROM workitem
