-- Sessions reaching each stage of the view, search, cart funnel in order.
, s1 AS (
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
    SELECT (SELECT count(*) FROM s1) AS n1, (SELECT count(*) FROM s2) AS n2, (SELECT count(*) FROM s3) AS n3
)
SELECT 1 AS stage, 'page_view' AS event_type, n1 AS sessions, CAST(NULL AS DOUBLE) AS share FROM counts
UNION ALL SELECT 2, 'search_query', n2, CASE WHEN n1 > 0 THEN n2 / n1 END FROM counts
UNION ALL SELECT 3, 'cart_add', n3, CASE WHEN n2 > 0 THEN n3 / n2 END FROM counts
