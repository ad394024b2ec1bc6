-- Each record's fields under the fixed event schema, with the whole text kept when it has a type error.
, raw_fields AS (
    SELECT f.topic, f."partition", f."offset", f.e, f.is_object, t.type_error, t.price, t.engagement_ms,
           t.results_count, o.t
    FROM fields f
    JOIN typed t USING (topic, "partition", "offset")
    JOIN object_text o USING (topic, "partition", "offset")
)
SELECT topic, "partition", "offset", e.event_id, e.ts, e.user_id, e.session_id, e.app_version, e.device_os,
       e.traffic_source, e.event_type, e.page_type, e.page_id, e.referrer, engagement_ms, e.product_id,
       e.category_id, price, e."query", e.filters, results_count, e.search_term, e.quantity,
       CASE WHEN t IS NULL OR t = '' THEN NULL WHEN NOT is_object OR type_error THEN t END AS corrupt_record
FROM raw_fields
