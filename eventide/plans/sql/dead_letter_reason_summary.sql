-- log: dead_letters
-- Per old validator reason: dead letters carrying it and how many pass the current rules.
, old AS (
    SELECT DISTINCT source_topic, source_partition, source_offset, unnest(reasons) AS old_reason FROM first_letters
)
SELECT o.old_reason, count(*) AS dead_letters, count(*) FILTER (WHERE len(j.reasons) = 0) AS now_valid,
       count(*) FILTER (WHERE len(j.reasons) = 0) / count(*) AS now_valid_share
FROM old o
JOIN judged j ON j.topic = o.source_topic AND j."partition" = o.source_partition AND j."offset" = o.source_offset
GROUP BY 1
