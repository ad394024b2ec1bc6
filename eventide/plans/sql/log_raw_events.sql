-- The raw topic's records.
log_records AS (
    SELECT key, value, topic, "partition", "offset", "timestamp" FROM raw_events
),
