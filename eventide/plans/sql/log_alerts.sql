-- log: whole
-- Every hour of every log partition against the same hour of the seven days before it.
, records AS (
    SELECT "partition", date_trunc('hour', min(ingest_time)) AS window_start, bool_or(len(reasons) > 0) AS is_bad
    FROM judged GROUP BY topic, "partition", "offset"
),
hours AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR)) AS window_start FROM records
),
filled AS (
    SELECT h.window_start, p."partition", count(r.window_start) AS messages, count(*) FILTER (r.is_bad) AS rejected
    FROM hours h CROSS JOIN (SELECT DISTINCT "partition" FROM records) p
    LEFT JOIN records r ON r.window_start = h.window_start AND r."partition" = p."partition"
    GROUP BY ALL
),
compared AS (
    SELECT f.window_start, f.window_start + INTERVAL 1 HOUR AS window_end, f."partition", f.messages, f.rejected,
           CASE WHEN count(e.messages) = 7 THEN min(e.messages) END AS low_messages,
           CASE WHEN count(e.messages) = 7 THEN max(e.messages) END AS high_messages,
           CASE WHEN count(e.messages) = 7 THEN max(e.rejected) END AS high_rejected
    FROM filled f LEFT JOIN filled e ON e."partition" = f."partition"
        AND date_diff('hour', e.window_start, f.window_start) IN (24, 48, 72, 96, 120, 144, 168)
    GROUP BY ALL
)
SELECT *, CASE WHEN messages < low_messages / 2.0 THEN 'low' WHEN messages > 2 * high_messages THEN 'high'
               WHEN rejected > 2 * high_rejected THEN 'bad_records' END AS alert
FROM compared
