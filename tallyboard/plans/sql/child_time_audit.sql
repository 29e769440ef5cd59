WITH items AS (
    SELECT * FROM workitem
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updateddate DESC NULLS LAST, parentid DESC NULLS LAST,
                 logged_time DESC NULLS LAST, subworkitem_logged_time DESC NULLS LAST
    ) = 1
)
SELECT item.id,
       count(child.id) AS children,
       coalesce(item.subworkitem_logged_time, 0) AS stored_time,
       coalesce(sum(child.logged_time), 0) AS child_time
FROM items item LEFT JOIN items child ON child.parentid = item.id AND child.id <> item.id
GROUP BY item.id, stored_time
HAVING abs(child_time - stored_time) > 0.001
