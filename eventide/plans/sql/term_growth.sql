-- Each hourly term count with the count of the hour before (0 when absent) and the change.
, counts AS (
    SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start,
           lower(trim("query", ' ')) AS term, count(*) AS n
    FROM clean WHERE event_type = 'search_query' GROUP BY 1, 2
)
SELECT c.window_start, c.window_start + INTERVAL 1 HOUR AS window_end, c.term, c.n,
       coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS delta
FROM counts c LEFT JOIN counts p ON p.term = c.term AND p.window_start = c.window_start - INTERVAL 1 HOUR
