-- Share of searches taken by the 50 most frequent terms.
, counts AS (
    SELECT lower(trim("query", ' ')) AS term, count(*) AS n FROM clean WHERE event_type = 'search_query' GROUP BY 1
), head AS (
    SELECT n FROM counts ORDER BY n DESC, term LIMIT 50
)
SELECT CAST((SELECT coalesce(sum(n), 0) FROM head) AS BIGINT) AS head_events,
       CAST((SELECT coalesce(sum(n), 0) FROM counts) AS BIGINT) AS total_events,
       (SELECT sum(n) FROM head) / (SELECT sum(n) FROM counts) AS share
