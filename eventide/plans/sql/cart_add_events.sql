-- Clean cart adds with the common fields, product, category and price.
SELECT event_id, event_time, user_id, session_id, app_version, device_os, traffic_source, product_id,
       category_id, price
FROM clean WHERE event_type = 'cart_add'
