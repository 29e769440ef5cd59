SELECT update_id, id, status, story_point, hours, updateddate,
       updateddate BETWEEN TIMESTAMP '2023-10-24 14:35:00.784'
                       AND TIMESTAMP '2023-10-24 14:59:59.784' AS in_rest_of_hour,
       updateddate BETWEEN TIMESTAMP '2023-10-24 14:35:36.784'
                       AND TIMESTAMP '2023-10-24 15:35:36.784' AS in_rolling_hour
FROM workitem_updates
WHERE in_rest_of_hour OR in_rolling_hour
