-- The 10 terms per hour that grew most over the previous hour.
, counts AS (
    SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start,
           lower(trim("query", ' ')) AS term, count(*) AS n
    FROM clean WHERE event_type = 'search_query' GROUP BY 1, 2
), growth AS (
    SELECT c.window_start, c.term, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS delta
    FROM counts c LEFT JOIN counts p ON p.term = c.term AND p.window_start = c.window_start - INTERVAL 1 HOUR
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY delta DESC, n DESC, term) AS rnk FROM growth
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rnk AS INTEGER) AS rank,
       term, n, prev_n, delta
FROM ranked WHERE rnk <= 10
