-- The ten products that most often share a session with each product.
, seen AS (
    SELECT DISTINCT user_id, session_id, product_id FROM clean WHERE event_type IN ('cart_add', 'favorite_add')
),
together AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS sessions_together
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.product_id <> b.product_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions_together DESC, related_product_id) AS INTEGER) AS "rank"
    FROM together
)
SELECT product_id, "rank", related_product_id, sessions_together,
       sessions_together / (SELECT count(*) FROM seen s WHERE s.product_id = r.product_id) AS share
FROM ranked r WHERE "rank" <= 10
