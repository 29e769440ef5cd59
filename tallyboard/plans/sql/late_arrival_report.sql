SELECT updateddate::DATE AS report_day,
       count(*) AS updates,
       count(*) FILTER (date_trunc('hour', loaded_at) > date_trunc('hour', updateddate)) AS missed_hour,
       count(*) FILTER (loaded_at::DATE > updateddate::DATE) AS missed_day,
       count(*) FILTER (updateddate > loaded_at) AS ahead_of_arrival,
       max(epoch_us(loaded_at) - epoch_us(updateddate)) / 1e6 AS max_delay_seconds
FROM (SELECT DISTINCT * FROM workitem_updates WHERE updateddate IS NOT NULL)
GROUP BY report_day
