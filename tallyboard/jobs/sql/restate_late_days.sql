WITH counts AS (
    SELECT status, strftime(updateddate, '%Y-%m-%d') AS date_column,
           count(*) AS item_count,
           count(*) FILTER (loaded_at < TIMESTAMP '2023-10-24 00:00:00') AS first_count
    FROM workitem_updates
    WHERE date_column BETWEEN '2023-09-14' AND '2023-10-23'
    GROUP BY ALL
)
SELECT *, bool_or(item_count > first_count) OVER (PARTITION BY date_column) AS restated FROM counts
