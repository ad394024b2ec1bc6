-- One summary row per client session.
SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS session_end,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_s,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'search_query') AS searches,
       count(*) FILTER (WHERE event_type = 'cart_add') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'favorite_add') AS favorites,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))) FILTER (WHERE event_type = 'cart_add'), 0)
            AS DECIMAL(18, 2)) AS cart_value
FROM clean
GROUP BY 1, 2
