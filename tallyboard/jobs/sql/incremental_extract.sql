SELECT *,
       CASE
           WHEN loaded_at <= TIMESTAMP '2023-09-14 00:00:00' THEN 1
           WHEN loaded_at <= TIMESTAMP '2023-10-24 14:35:36.784' THEN 2
           ELSE 3
       END AS run_no
FROM workitem_updates
