-- log: whole
-- One row per user over the archive and the live log.
, category_counts AS (
    SELECT user_id, category_id, count(*) AS n FROM clean
    WHERE event_type IN ('cart_add', 'favorite_add') AND category_id IS NOT NULL
    GROUP BY ALL
),
top_categories AS (
    SELECT user_id, category_id FROM category_counts
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category_id) = 1
),
last_events AS (
    SELECT user_id, device_os FROM clean
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) = 1
),
activity AS (
    SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
           count(DISTINCT epoch_us(event_time) // 86400000000) AS active_days, count(DISTINCT session_id) AS sessions,
           count(*) FILTER (event_type = 'page_view') AS page_views,
           count(*) FILTER (event_type = 'search_query') AS searches,
           count(*) FILTER (event_type = 'cart_add') AS cart_adds,
           count(*) FILTER (event_type = 'favorite_add') AS favorites,
           CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (event_type = 'cart_add'), 0) AS DECIMAL(18,2)) AS cart_value
    FROM clean GROUP BY user_id
)
SELECT a.*, c.category_id AS top_category, l.device_os AS last_device_os
FROM activity a LEFT JOIN top_categories c USING (user_id) JOIN last_events l USING (user_id)
