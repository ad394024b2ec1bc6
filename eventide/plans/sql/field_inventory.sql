-- Top-level fields of every JSON object in the log, by event type and JSON type.
, members AS (
    SELECT e.event_type, e.app_version, ingest_time, value, unnest(list_distinct(json_keys(decode(value)))) AS field
    FROM fields WHERE is_object
),
typed_members AS (
    SELECT *, json_type(json_extract(decode(value), '$."' || field || '"')) AS kind FROM members
)
SELECT event_type, field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                 WHEN 'NULL' THEN 'null' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE 'number' END AS json_type,
       count(*) AS records, count(DISTINCT app_version) AS app_versions,
       min(ingest_time) AS first_seen, max(ingest_time) AS last_seen,
       field IN ('event_id', 'ts', 'user_id', 'session_id', 'app_version', 'device_os', 'traffic_source', 'event_type', 'page_type',
                 'page_id', 'referrer', 'engagement_ms', 'product_id', 'category_id', 'price', 'query', 'filters', 'results_count')
           AS documented
FROM typed_members
GROUP BY ALL
