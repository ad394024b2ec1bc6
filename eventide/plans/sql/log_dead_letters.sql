-- Dead letters as log records at their source position: one per position, the first by failure time.
first_letters AS (
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_topic, source_partition, source_offset
                                     ORDER BY failed_at, dlq_offset) AS copy_no
        FROM dead_letters
    ) WHERE copy_no = 1
),
log_records AS (
    SELECT key, value, source_topic AS topic, source_partition AS "partition", source_offset AS "offset",
           ingest_time AS "timestamp"
    FROM first_letters
),
