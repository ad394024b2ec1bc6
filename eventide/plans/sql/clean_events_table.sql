-- The clean events with their UTC date.
SELECT event_id, event_time, user_id, session_id, app_version, device_os, traffic_source, event_type, page_type,
       page_id, referrer, engagement_ms, product_id, category_id, price, "query", filters, results_count,
       ingest_time, "partition", "offset",
       DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS event_date
FROM clean
