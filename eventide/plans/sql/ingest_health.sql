-- Per ingest hour and partition: records, value bytes and lag from event time to ingest time.
, lags AS (
    SELECT ingest_time, "partition", value,
           CASE WHEN is_object THEN (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 END AS lag_s
    FROM typed
)
SELECT to_timestamp(floor(epoch_us(ingest_time) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(ingest_time) / 3600000000) * 3600 + 3600) AS window_end,
       "partition", count(*) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes,
       avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s
FROM lags
GROUP BY 1, 2, 3
