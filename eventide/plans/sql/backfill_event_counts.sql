-- log: replay
-- Hourly clean event counts per type over the replayed retention window.
SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600 + 3600) AS window_end,
       event_type, count(*) AS "count"
FROM clean
GROUP BY 1, 2, 3
