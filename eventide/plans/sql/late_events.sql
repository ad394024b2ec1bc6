-- Valid records whose 1-minute window ends at or before the watermark left by earlier valid records.
, marked AS (
    SELECT *, max(event_time) OVER (ORDER BY ingest_time, "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
    FROM valid
)
SELECT "partition", "offset", event_id, event_time, ingest_time, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) / 1e6 AS lateness_s
FROM marked
WHERE to_timestamp(floor(epoch_us(event_time) / 60000000) * 60 + 60) <= watermark
