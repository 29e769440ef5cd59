WITH labels AS (
    SELECT column_name, label, count(*) AS row_count
    FROM workitem_updates UNPIVOT (label FOR column_name IN (status, stage))
    GROUP BY ALL
)
SELECT column_name,
       label,
       first_value(label) OVER (
           PARTITION BY column_name, regexp_replace(lower(label), '[^\p{L}\p{N}]', '', 'g')
           ORDER BY row_count DESC, label
       ) AS usual_label,
       row_count
FROM labels
QUALIFY label <> usual_label
