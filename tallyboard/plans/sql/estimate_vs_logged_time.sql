SELECT projectid, workitemtypeid,
       count(*) AS item_count,
       sum(w.hours) AS estimated_time,
       sum(w.logged_time) AS logged_time,
       sum(w.logged_time) / sum(w.hours) AS overrun_ratio,
       count(*) FILTER (w.logged_time > w.hours) AS items_over
FROM workitem w
WHERE stage = 'Done' AND isfinite(w.hours) AND w.hours > 0 AND isfinite(w.logged_time)
GROUP BY projectid, workitemtypeid
