-- The 10 log keys with the most records per UTC day of ingest, with their share and partitions.
WITH per_key AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           decode(key) AS key_text,
           count(*) AS records,
           count(DISTINCT "partition") AS partitions
    FROM raw_events
    GROUP BY 1, 2
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY day ORDER BY records DESC, key_text ASC NULLS LAST) AS rnk,
           sum(records) OVER (PARTITION BY day) AS day_records
    FROM per_key
)
SELECT day, CAST(rnk AS INTEGER) AS rank, key_text, records,
       CAST(records AS DOUBLE) / CAST(day_records AS DOUBLE) AS share, partitions
FROM ranked
WHERE rnk <= 10
