-- Per UTC day, the 10 terms that most often found nothing.
, per_day AS (
    SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, lower(trim("query", ' ')) AS term,
           count(*) AS searches, count(*) FILTER (WHERE results_count = 0) AS zero_result_searches
    FROM clean WHERE event_type = 'search_query' GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY zero_result_searches DESC, term) AS rnk
    FROM per_day WHERE zero_result_searches > 0
)
SELECT day, CAST(rnk AS INTEGER) AS rank, term, zero_result_searches, searches FROM ranked WHERE rnk <= 10
