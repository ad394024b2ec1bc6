-- Daily sessions, sessions with a cart add and cart value per traffic source of each session's first event.
, sessions AS (
    SELECT user_id, session_id, min(event_time) AS session_start,
           arg_min(traffic_source, (event_time, event_id)) AS traffic_source,
           count(*) FILTER (WHERE event_type = 'cart_add') AS cart_adds,
           coalesce(sum(CAST(price AS DECIMAL(18, 2))) FILTER (WHERE event_type = 'cart_add'), 0) AS cart_value
    FROM clean GROUP BY 1, 2
)
SELECT CAST(timezone('UTC', session_start) AS DATE) AS day, traffic_source, count(*) AS sessions,
       count(*) FILTER (WHERE cart_adds > 0) AS sessions_with_cart,
       CAST(sum(cart_value) AS DECIMAL(18, 2)) AS cart_value
FROM sessions GROUP BY 1, 2
