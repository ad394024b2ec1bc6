-- Moves from each step of a session to the next one; sessions come from start and leave to exit.
, steps AS (
    SELECT user_id, session_id, CASE WHEN event_type = 'page_view' THEN page_type ELSE event_type END AS step,
           row_number() OVER (PARTITION BY user_id, session_id ORDER BY event_time, event_id) AS place
    FROM clean
),
moves AS (
    SELECT a.step, coalesce(b.step, 'exit') AS next_step
    FROM steps a LEFT JOIN steps b ON b.user_id = a.user_id AND b.session_id = a.session_id AND b.place = a.place + 1
    UNION ALL
    SELECT 'start', step FROM steps WHERE place = 1
),
counts AS (
    SELECT step, next_step, count(*) AS moves FROM moves GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY step) AS share FROM counts
