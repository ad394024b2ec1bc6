-- Cart adds credited to the last search before them in their session, per term.
, marked AS (
    SELECT event_type, price, event_id,
           last_value(CASE WHEN event_type = 'search_query' THEN event_id END IGNORE NULLS) OVER (
               PARTITION BY user_id, session_id ORDER BY event_time, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS search_id
    FROM clean
),
credited AS (
    SELECT search_id, count(*) AS cart_adds, sum(CAST(price AS DECIMAL(18,2))) AS cart_value
    FROM marked WHERE event_type = 'cart_add' GROUP BY search_id
),
all_searches AS (
    SELECT event_id AS search_id, lower(trim("query", ' ')) AS term FROM clean WHERE event_type = 'search_query'
)
SELECT s.term, count(s.search_id) AS searches, count(s.search_id) FILTER (c.cart_adds > 0) AS searches_with_cart,
       CAST(coalesce(sum(c.cart_adds), 0) AS BIGINT) AS cart_adds,
       CAST(coalesce(sum(c.cart_value), 0) AS DECIMAL(18,2)) AS cart_value,
       CASE WHEN count(s.search_id) > 0 THEN count(s.search_id) FILTER (c.cart_adds > 0) / count(s.search_id) END AS conversion
FROM all_searches s FULL JOIN credited c ON s.search_id = c.search_id
GROUP BY s.term
