-- Every raw record decoded, parsed with the event dictionary, repaired, timed and judged;
-- then the clean events (valid records, first copy per event_id in log order).
-- A WITH-list body that reads log_records (see log_*.sql); query files that use it continue after it.
src AS (
    SELECT topic, "partition", "offset", "timestamp" AS ingest_time, key, value, decode(value) AS t
    FROM log_records
),
objects AS (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT', false) AS is_object FROM src
),
object_text AS (
    SELECT *, CASE WHEN is_object THEN t END AS o FROM objects
),
fields AS (
    SELECT topic, "partition", "offset", ingest_time, key, value, is_object,
        json_transform(o, '{"event_id":"VARCHAR","ts":"VARCHAR","user_id":"VARCHAR",
            "session_id":"VARCHAR","app_version":"VARCHAR","device_os":"VARCHAR","traffic_source":"VARCHAR",
            "event_type":"VARCHAR","page_type":"VARCHAR","page_id":"VARCHAR","referrer":"VARCHAR",
            "product_id":"VARCHAR","category_id":"VARCHAR","query":"VARCHAR","search_term":"VARCHAR",
            "quantity":"VARCHAR","filters":"MAP(VARCHAR, VARCHAR)"}') AS e,
        json_type(o, '$.price') AS price_type,
        json_extract_string(o, '$.price') AS price_text,
        json_type(o, '$.engagement_ms') AS engagement_type,
        json_extract_string(o, '$.engagement_ms') AS engagement_text,
        json_type(o, '$.results_count') AS count_type,
        json_extract_string(o, '$.results_count') AS count_text,
        json_type(o, '$.filters') AS filters_type
    FROM object_text
),
typed AS (
    SELECT topic, "partition", "offset", ingest_time, key, value, is_object,
        e.event_id, e.ts, e.user_id, e.session_id, e.app_version, e.device_os, e.traffic_source, e.event_type,
        CASE WHEN starts_with(e.page_type, '["') THEN json_extract_string(e.page_type, '$[0]') ELSE e.page_type END
            AS page_type,
        e.page_id, e.referrer, e.product_id,
        coalesce(e.category_id,
                 CASE WHEN e.event_type = 'cart_add' AND starts_with(e.quantity, 'cat_') THEN e.quantity END)
            AS category_id,
        coalesce(e."query", e.search_term) AS "query",
        e.filters,
        CASE WHEN price_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(price_text AS DOUBLE)
             WHEN price_type = 'VARCHAR' AND price_text = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS price,
        CASE WHEN engagement_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(engagement_text AS DOUBLE)
             WHEN engagement_type = 'VARCHAR' AND engagement_text = 'NaN' THEN CAST('NaN' AS DOUBLE) END
            AS engagement_ms,
        CASE WHEN count_type IN ('BIGINT', 'UBIGINT') THEN CAST(count_text AS BIGINT) END AS results_count,
        is_object AND (
            (price_type NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                AND NOT (price_type = 'VARCHAR' AND price_text = 'NaN'))
            OR (engagement_type NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                AND NOT (engagement_type = 'VARCHAR' AND engagement_text = 'NaN'))
            OR count_type NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR filters_type NOT IN ('NULL', 'OBJECT')
        ) IS TRUE AS type_error,
        CASE WHEN regexp_full_match(e.ts,
                '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?')
             THEN TRY_CAST(replace(substr(e.ts, 1, 10) || 'T' || substr(e.ts, 12), 'Z', '+00:00')
                           || CASE WHEN regexp_matches(e.ts, '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE '+00:00' END
                           AS TIMESTAMPTZ) END AS event_time
    FROM fields
),
judged AS (
    SELECT *,
        CASE WHEN NOT is_object THEN ['malformed_json'] ELSE list_filter([
            CASE WHEN type_error THEN 'type_mismatch' END,
            CASE WHEN event_id IS NULL OR ts IS NULL OR user_id IS NULL OR session_id IS NULL OR event_type IS NULL
                 THEN 'missing_required' END,
            CASE WHEN event_type NOT IN ('page_view', 'search_query', 'cart_add', 'favorite_add')
                 THEN 'unknown_event_type' END,
            CASE WHEN ts IS NOT NULL AND event_time IS NULL THEN 'bad_ts' END,
            CASE WHEN event_time > ingest_time + INTERVAL 5 MINUTE THEN 'future_ts' END,
            CASE WHEN event_type IN ('cart_add', 'favorite_add') AND product_id IS NULL THEN 'missing_product' END,
            CASE WHEN event_type = 'page_view'
                      AND (page_type IS NULL OR page_type NOT IN ('home', 'category', 'product', 'search'))
                 THEN 'bad_page_type' END,
            CASE WHEN event_type = 'search_query' AND ("query" IS NULL OR trim("query", ' ') = '')
                 THEN 'missing_query' END,
            CASE WHEN coalesce(isnan(price) OR price < 0 OR price >= 1e12, false)
                      OR coalesce(isnan(engagement_ms) OR engagement_ms < 0 OR engagement_ms >= 1e12, false)
                      OR coalesce(results_count < 0 OR results_count >= 1e12, false)
                 THEN 'bad_number' END
        ], lambda x: x IS NOT NULL) END AS reasons
    FROM typed
),
valid AS (
    SELECT * FROM judged WHERE len(reasons) = 0
),
clean AS (
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, "partition", "offset") AS copy_no
        FROM valid
    ) WHERE copy_no = 1
)
