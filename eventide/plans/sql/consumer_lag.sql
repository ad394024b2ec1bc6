-- Per log partition: where a stopped consumer resumes and what waits for it.
WITH commits AS (
    SELECT DISTINCT "partition", next_offset, committed_at FROM committed_offsets WHERE topic = 'shop.events.raw'
    QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY batch_id DESC) = 1
),
records AS (SELECT * FROM raw_events WHERE topic = 'shop.events.raw'),
bounds AS (SELECT "partition", min("offset") AS lo, max("offset") AS hi FROM records GROUP BY "partition"),
starts AS (
    SELECT "partition", coalesce(next_offset, lo) AS start_offset, committed_at, hi
    FROM bounds FULL JOIN commits USING ("partition")
)
SELECT s."partition", s.start_offset, s.committed_at AS last_commit, s.hi AS end_offset,
       count(r."offset") AS waiting_records, CAST(coalesce(sum(octet_length(r.value)), 0) AS BIGINT) AS waiting_bytes,
       min(r."timestamp") AS oldest_waiting
FROM starts s LEFT JOIN records r ON r."partition" = s."partition" AND r."offset" >= s.start_offset
GROUP BY ALL
