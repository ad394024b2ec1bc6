-- The view, search, cart funnel per UTC day of each session's first event.
, starts AS (
    SELECT user_id, session_id, CAST(timezone('UTC', min(event_time)) AS DATE) AS day FROM clean GROUP BY 1, 2
), s1 AS (
    SELECT user_id, session_id, min(event_time) AS t1 FROM clean WHERE event_type = 'page_view' GROUP BY 1, 2
), s2 AS (
    SELECT c.user_id, c.session_id, min(c.event_time) AS t2
    FROM clean c JOIN s1 USING (user_id, session_id)
    WHERE c.event_type = 'search_query' AND c.event_time >= s1.t1 GROUP BY 1, 2
), s3 AS (
    SELECT c.user_id, c.session_id, min(c.event_time) AS t3
    FROM clean c JOIN s2 USING (user_id, session_id)
    WHERE c.event_type = 'cart_add' AND c.event_time >= s2.t2 GROUP BY 1, 2
), counts AS (
    SELECT st.day, count(s1.t1) AS n1, count(s2.t2) AS n2, count(s3.t3) AS n3
    FROM s1 JOIN starts st USING (user_id, session_id)
    LEFT JOIN s2 USING (user_id, session_id) LEFT JOIN s3 USING (user_id, session_id)
    GROUP BY 1
)
SELECT day, 1 AS stage, 'page_view' AS event_type, n1 AS sessions, CAST(NULL AS DOUBLE) AS share FROM counts
UNION ALL SELECT day, 2, 'search_query', n2, CASE WHEN n1 > 0 THEN n2 / n1 END FROM counts
UNION ALL SELECT day, 3, 'cart_add', n3, CASE WHEN n2 > 0 THEN n3 / n2 END FROM counts
