-- Each record's log metadata with key and value bytes as text.
SELECT topic, "partition", "offset", "timestamp" AS ingest_time, decode(key) AS key_text, decode(value) AS value_text
FROM raw_events
