-- log: whole
-- Favorited products that were not carted since and now cost less.
, priced AS (
    SELECT user_id, product_id, event_type, event_time, event_id, CAST(price AS DECIMAL(18,2)) AS price
    FROM clean WHERE event_type IN ('cart_add', 'favorite_add')
),
favorites AS (
    SELECT * FROM priced WHERE event_type = 'favorite_add' AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, event_id DESC) = 1
),
current_prices AS (
    SELECT product_id, price FROM priced WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT f.user_id, f.product_id, f.event_time AS favorited_at, f.price AS favorite_price, c.price AS current_price
FROM favorites f JOIN current_prices c ON c.product_id = f.product_id AND c.price < f.price
WHERE NOT EXISTS (
    SELECT 1 FROM priced p WHERE p.event_type = 'cart_add' AND p.user_id = f.user_id AND p.product_id = f.product_id
        AND (p.event_time, p.event_id) > (f.event_time, f.event_id)
)
