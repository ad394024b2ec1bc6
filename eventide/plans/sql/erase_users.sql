-- The archive and the dead letters without the records of one account.
WITH stored AS (
    SELECT 'event_archive' AS store, topic, "partition", "offset", "timestamp", key, value FROM event_archive
    UNION ALL
    SELECT 'dead_letters', source_topic, source_partition, source_offset, ingest_time, key, value FROM dead_letters
),
texts AS (
    SELECT *, decode(key) AS k, decode(value) AS t FROM stored
),
objects AS (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT', false) AS is_object FROM texts
)
SELECT store, topic, "partition", "offset", "timestamp", key, value FROM objects
WHERE k IS DISTINCT FROM 'user_00000007'
  AND CASE WHEN is_object THEN json_extract_string(t, '$.user_id') IS DISTINCT FROM 'user_00000007'
           ELSE coalesce(NOT contains(t, 'user_00000007'), true) END
