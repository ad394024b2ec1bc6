-- Raw records per ingest hour and first broken rule, or ok.
SELECT to_timestamp(floor(epoch_us(ingest_time) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(ingest_time) / 3600000000) * 3600 + 3600) AS window_end,
       coalesce(reasons[1], 'ok') AS first_reason, count(*) AS messages
FROM judged
GROUP BY 1, 2, 3
