-- Per event_id among valid records: copies and the position of the first in log order.
SELECT event_id, count(*) AS copies,
       arg_min("partition", (ingest_time, "partition", "offset")) AS kept_partition,
       arg_min("offset", (ingest_time, "partition", "offset")) AS kept_offset,
       min(ingest_time) AS kept_ingest_time
FROM valid
GROUP BY 1
