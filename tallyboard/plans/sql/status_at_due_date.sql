WITH due AS (SELECT DISTINCT id, due_date FROM workitem WHERE due_date IS NOT NULL),
saves AS (
    SELECT * FROM workitem_updates
    WHERE updateddate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updateddate ORDER BY update_id DESC) = 1
)
SELECT due.id, due_date, update_id, updateddate, status, stage
FROM due ASOF LEFT JOIN saves ON saves.id = due.id AND due_date >= updateddate
