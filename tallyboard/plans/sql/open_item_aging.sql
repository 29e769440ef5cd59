SELECT projectid, stage,
       count(*) FILTER (age BETWEEN 0 AND 6) AS days_0_6,
       count(*) FILTER (age BETWEEN 7 AND 29) AS days_7_29,
       count(*) FILTER (age BETWEEN 30 AND 89) AS days_30_89,
       count(*) FILTER (age >= 90) AS days_90_up,
       count(*) FILTER (createddate IS NULL) AS undated
FROM (SELECT *, DATE '2023-10-24' - createddate::DATE AS age FROM workitem)
WHERE stage <> 'Done' AND coalesce(age, 0) >= 0
GROUP BY projectid, stage
