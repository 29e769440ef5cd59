WITH RECURSIVE items AS (
    SELECT id, parentid, hours, logged_time FROM workitem
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updateddate DESC NULLS LAST, parentid DESC NULLS LAST,
                 hours DESC NULLS LAST, logged_time DESC NULLS LAST
    ) = 1
),
members AS (
    SELECT id AS top, id FROM items
    UNION
    SELECT top, items.id FROM members JOIN items ON items.parentid = members.id
)
SELECT top AS id,
       count(*) AS subtree_items,
       sum(coalesce(hours, 0)) AS estimated_time,
       sum(coalesce(items.logged_time, 0)) AS logged_time
FROM members JOIN items USING (id)
GROUP BY top
