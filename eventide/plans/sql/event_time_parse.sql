-- Each record's ts text and its strict ISO-8601 reading.
SELECT topic, "partition", "offset", ts, event_time FROM typed
