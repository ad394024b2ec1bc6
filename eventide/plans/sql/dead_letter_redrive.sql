-- log: dead_letters
-- Dead letters that pass the current rules, as clean events (first per event_id by append time and position).
SELECT event_id, event_time, user_id, session_id, app_version, device_os, traffic_source, event_type, page_type,
       page_id, referrer, engagement_ms, product_id, category_id, price, "query", filters, results_count,
       ingest_time, "partition", "offset"
FROM clean
