-- Archived and live records as one log.
log_records AS (
    SELECT key, value, topic, "partition", "offset", "timestamp" FROM event_archive
    UNION ALL
    SELECT key, value, topic, "partition", "offset", "timestamp" FROM raw_events
),
