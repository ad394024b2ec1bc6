-- Every raw record unchanged, with the UTC date of its append time.
SELECT key, value, topic, "partition", "offset", "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date
FROM raw_events
