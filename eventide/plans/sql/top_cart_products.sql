-- The 10 most added-to-cart products per hour.
, activity AS (
    SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start,
           product_id, count(*) AS n, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_price
    FROM clean WHERE event_type = 'cart_add' GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, product_id) AS rnk FROM activity
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rnk AS INTEGER) AS rank,
       product_id, n, total_price
FROM ranked WHERE rnk <= 10
