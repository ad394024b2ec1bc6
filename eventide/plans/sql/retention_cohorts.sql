-- log: whole
-- Users by day of first activity, active again on later days.
, days AS (SELECT DISTINCT user_id, epoch_us(event_time) // 86400000000 AS day FROM clean),
cohorts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
active AS (
    SELECT first_day, day - first_day AS day_number, count(*) AS users
    FROM days JOIN cohorts USING (user_id) GROUP BY ALL
)
SELECT DATE '1970-01-01' + CAST(a.first_day AS INTEGER) AS cohort_day, CAST(a.day_number AS INTEGER) AS day_number,
       a.users, a.users / s.users AS share
FROM active a JOIN active s ON s.first_day = a.first_day AND s.day_number = 0
