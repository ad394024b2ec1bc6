-- Archived and live records appended in the seven days up to 2024-03-08 00:00 UTC, one per log position.
WITH both_logs AS (
    SELECT key, value, topic, "partition", "offset", "timestamp" FROM event_archive
    UNION ALL
    SELECT key, value, topic, "partition", "offset", "timestamp" FROM raw_events
), in_window AS (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy
    FROM both_logs
    WHERE "timestamp" > TIMESTAMPTZ '2024-03-01 00:00:00+00:00'
      AND "timestamp" <= TIMESTAMPTZ '2024-03-08 00:00:00+00:00'
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM in_window WHERE copy = 1
