-- Dwell time of every page view: reported engagement, else the gap to the session's next event.
, ordered AS (
    SELECT *, lead(event_time) OVER (PARTITION BY user_id, session_id ORDER BY event_time, event_id) AS next_time
    FROM clean
)
SELECT event_id, user_id, session_id, event_time, page_type,
       CAST(coalesce(floor(engagement_ms), floor((epoch_us(next_time) - epoch_us(event_time)) / 1000)) AS BIGINT)
           AS dwell_ms
FROM ordered
WHERE event_type = 'page_view'
