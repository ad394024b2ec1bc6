-- Share of cart adds and favorites taken by the 50 most active products.
, counts AS (
    SELECT product_id, count(*) AS n FROM clean WHERE event_type IN ('cart_add', 'favorite_add') GROUP BY 1
), head AS (
    SELECT n FROM counts ORDER BY n DESC, product_id LIMIT 50
)
SELECT CAST((SELECT coalesce(sum(n), 0) FROM head) AS BIGINT) AS head_events,
       CAST((SELECT coalesce(sum(n), 0) FROM counts) AS BIGINT) AS total_events,
       (SELECT sum(n) FROM head) / (SELECT sum(n) FROM counts) AS share
