-- Every rejected raw record with its original bytes, position and reasons.
SELECT topic, "partition", "offset", ingest_time, key, value, reasons FROM judged WHERE len(reasons) > 0
