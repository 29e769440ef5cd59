WITH saves AS (
    SELECT *, min(updateddate) FILTER (status = 'In-Progress') OVER (PARTITION BY projectid, id) AS started
    FROM workitem_updates
),
cycles AS (
    SELECT projectid, min(epoch_us(updateddate) - epoch_us(started)) / 3.6e9 AS taken
    FROM saves
    WHERE stage = 'Done' AND updateddate >= started
    GROUP BY projectid, id
)
SELECT projectid,
       count(*) AS finished_items,
       avg(taken) AS mean_hours,
       quantile_cont(taken, 0.5) AS median_hours,
       quantile_cont(taken, 0.9) AS p90_hours
FROM cycles
GROUP BY projectid
