-- Hourly page dwell statistics per page type, with exact interpolated median and 95th percentile.
, ordered AS (
    SELECT *, lead(event_time) OVER (PARTITION BY user_id, session_id ORDER BY event_time, event_id) AS next_time
    FROM clean
), dwell AS (
    SELECT event_time, page_type,
           CAST(coalesce(floor(engagement_ms), floor((epoch_us(next_time) - epoch_us(event_time)) / 1000))
                AS BIGINT) AS dwell_ms
    FROM ordered WHERE event_type = 'page_view'
)
SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600 + 3600) AS window_end,
       page_type, count(*) AS views, count(dwell_ms) AS views_with_dwell, avg(dwell_ms) AS mean_dwell_ms,
       percentile_cont(0.5) WITHIN GROUP (ORDER BY dwell_ms) AS median_dwell_ms,
       percentile_cont(0.95) WITHIN GROUP (ORDER BY dwell_ms) AS p95_dwell_ms
FROM dwell
GROUP BY 1, 2, 3
