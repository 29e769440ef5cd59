WITH newest AS (
    SELECT * FROM workitem
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updateddate DESC, projectid DESC, tenantid DESC, parentid DESC, progress DESC,
                 start_date DESC, due_date DESC, hours DESC, stage DESC, status DESC
    ) = 1
),
spellings AS (
    SELECT field, label, count(*) AS uses,
           translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -' || chr(8209), 'abcdefghijklmnopqrstuvwxyz') AS letters
    FROM (SELECT 'stage' AS field, stage AS label FROM newest UNION ALL SELECT 'status', status FROM newest)
    GROUP BY field, label
),
usual AS (
    SELECT field, label, first(label) OVER (PARTITION BY field, letters ORDER BY uses DESC, label) AS spelling
    FROM spellings
    WHERE letters <> ''
),
clean AS (
    SELECT id, projectid, tenantid,
           CASE WHEN parentid <> id AND parentid IN (SELECT id FROM newest) THEN parentid END AS parentid,
           CASE WHEN progress BETWEEN 0 AND 100 THEN progress END AS progress,
           start_date,
           CASE WHEN due_date < start_date THEN NULL ELSE due_date END AS due_date,
           updateddate,
           CASE WHEN isfinite(hours) AND hours >= 0 AND hours <> 9999 THEN hours END AS hours,
           (SELECT spelling FROM usual WHERE field = 'stage' AND label = stage) AS stage,
           (SELECT spelling FROM usual WHERE field = 'status' AND label = status) AS status
    FROM newest
)
SELECT clean.*,
       nullif(concat_ws(',',
           CASE WHEN clean.parentid IS DISTINCT FROM newest.parentid THEN 'parentid' END,
           CASE WHEN clean.progress IS DISTINCT FROM newest.progress THEN 'progress' END,
           CASE WHEN clean.due_date IS DISTINCT FROM newest.due_date THEN 'due_date' END,
           CASE WHEN clean.hours IS DISTINCT FROM newest.hours THEN 'hours' END,
           CASE WHEN clean.stage IS DISTINCT FROM newest.stage THEN 'stage' END,
           CASE WHEN clean.status IS DISTINCT FROM newest.status THEN 'status' END
       ), '') AS repaired
FROM clean JOIN newest USING (id)
