-- Daily events and distinct users per device, plus the day's total under device 'all'.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, device_os, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM clean GROUP BY 1, 2
UNION ALL
SELECT CAST(timezone('UTC', event_time) AS DATE), 'all', count(*), count(DISTINCT user_id)
FROM clean GROUP BY 1
