-- Each record's fields after the old-client repairs.
SELECT topic, "partition", "offset", event_type, page_type, "query", category_id FROM typed
