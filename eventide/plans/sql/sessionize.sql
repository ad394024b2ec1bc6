-- Sessions closed by 30 minutes of inactivity within each client session.
, gaps AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
    FROM clean WINDOW w AS (PARTITION BY user_id, session_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY user_id, session_id ORDER BY event_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM gaps
)
SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'search_query') AS searches,
       count(*) FILTER (WHERE event_type = 'cart_add') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'favorite_add') AS favorites,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))) FILTER (WHERE event_type = 'cart_add'), 0)
            AS DECIMAL(18, 2)) AS cart_value
FROM numbered GROUP BY user_id, session_id, sid
