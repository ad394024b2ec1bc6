-- Events and distinct users per value of each audience dimension, plus a total.
SELECT 'device_os' AS dimension, device_os AS value, count(*) AS events, count(DISTINCT user_id) AS users
FROM clean GROUP BY 2
UNION ALL SELECT 'traffic_source', traffic_source, count(*), count(DISTINCT user_id) FROM clean GROUP BY 2
UNION ALL SELECT 'app_version', app_version, count(*), count(DISTINCT user_id) FROM clean GROUP BY 2
UNION ALL SELECT 'referrer', referrer, count(*), count(DISTINCT user_id) FROM clean GROUP BY 2
UNION ALL SELECT 'all', NULL, count(*), count(DISTINCT user_id) FROM clean
