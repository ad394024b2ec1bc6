-- Records of the raw topic at or above the next offset of each partition's latest commit.
WITH commits AS (
    SELECT DISTINCT * FROM committed_offsets WHERE topic = 'shop.events.raw'
), starts AS (
    SELECT "partition", arg_max(next_offset, batch_id) AS start FROM commits GROUP BY 1
)
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp"
FROM raw_events r
LEFT JOIN starts s ON r."partition" = s."partition"
WHERE r.topic = 'shop.events.raw' AND (s.start IS NULL OR r."offset" >= s.start)
