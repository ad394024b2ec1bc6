-- Per app version: records, rejected records, their share and the commonest first reason.
, firsts AS (
    SELECT app_version, reasons[1] AS first_reason FROM judged
), top AS (
    SELECT app_version, arg_min(first_reason, (-n, first_reason)) AS top_reason FROM (
        SELECT app_version, first_reason, count(*) AS n FROM firsts WHERE first_reason IS NOT NULL GROUP BY 1, 2
    ) GROUP BY 1
), totals AS (
    SELECT app_version, count(*) AS messages, count(first_reason) AS rejected FROM firsts GROUP BY 1
)
SELECT t.app_version, t.messages, t.rejected, t.rejected / t.messages AS reject_share, p.top_reason
FROM totals t LEFT JOIN top p ON t.app_version IS NOT DISTINCT FROM p.app_version
