WITH RECURSIVE items AS (
    SELECT id, parentid FROM workitem
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updateddate DESC NULLS LAST, parentid DESC NULLS LAST
    ) = 1
),
above AS (
    SELECT id, id AS ancestor, parentid FROM items
    UNION
    SELECT above.id, items.id, items.parentid FROM above JOIN items ON items.id = above.parentid
),
walks AS (
    SELECT above.id,
           bool_or(above.parentid IS NULL) AS is_rooted,
           bool_or(above.parentid = above.id) AS comes_back,
           max(ancestor) FILTER (items.id IS NULL) AS root_id,
           count(*) - 1 AS links
    FROM above LEFT JOIN items ON items.id = above.parentid
    GROUP BY above.id
)
SELECT id,
       CASE
           WHEN is_rooted THEN 'rooted'
           WHEN root_id IS NOT NULL THEN 'orphaned'
           WHEN comes_back THEN 'in_loop'
           ELSE 'below_loop'
       END AS outcome,
       root_id,
       CASE WHEN root_id IS NOT NULL THEN links::INTEGER END AS depth
FROM walks
