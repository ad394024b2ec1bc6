-- Per app version and device: events, events ingested over 10 minutes after their time, median and max lag.
, lags AS (
    SELECT app_version, device_os, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS lag_s FROM clean
)
SELECT app_version, device_os, count(*) AS events, count(*) FILTER (WHERE lag_s > 600) AS late_events,
       count(*) FILTER (WHERE lag_s > 600) / count(*) AS late_share,
       percentile_cont(0.5) WITHIN GROUP (ORDER BY lag_s) AS median_lag_s, max(lag_s) AS max_lag_s
FROM lags
GROUP BY 1, 2
