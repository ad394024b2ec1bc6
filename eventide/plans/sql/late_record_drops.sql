-- Late valid records per ingest hour with their largest and mean lateness.
, marked AS (
    SELECT *, max(event_time) OVER (ORDER BY ingest_time, "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
    FROM valid
), late AS (
    SELECT ingest_time, (epoch_us(watermark) - epoch_us(event_time)) / 1e6 AS lateness_s
    FROM marked WHERE to_timestamp(floor(epoch_us(event_time) / 60000000) * 60 + 60) <= watermark
)
SELECT to_timestamp(floor(epoch_us(ingest_time) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(ingest_time) / 3600000000) * 3600 + 3600) AS window_end,
       count(*) AS late_records, max(lateness_s) AS max_lateness_s, avg(lateness_s) AS mean_lateness_s
FROM late GROUP BY 1, 2
