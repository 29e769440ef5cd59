WITH saves AS (SELECT DISTINCT * FROM workitem_updates WHERE updateddate IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY updateddate, update_id) AS place,
           row_number() OVER (PARTITION BY id, status ORDER BY updateddate, update_id) AS place_in_status
    FROM saves
),
runs AS (
    SELECT id, status, min(place) AS first_place, min(updateddate) AS valid_from, count(*) AS versions
    FROM numbered
    GROUP BY id, status, place - place_in_status
)
SELECT id, (row_number() OVER history)::INTEGER AS period_no, status, valid_from,
       lead(valid_from) OVER history AS valid_to, versions
FROM runs
WINDOW history AS (PARTITION BY id ORDER BY first_place)
