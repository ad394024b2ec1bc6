-- Per UTC day of ingest: valid records, first copies, repeats and byte-identical repeats.
, firsts AS (
    SELECT event_id, arg_min(value, (ingest_time, "partition", "offset")) AS first_value,
           min((ingest_time, "partition", "offset")) AS first_pos
    FROM valid GROUP BY 1
), marked AS (
    SELECT v.ingest_time, (v.ingest_time, v."partition", v."offset") = f.first_pos AS is_first,
           v.value = f.first_value AS same_value
    FROM valid v JOIN firsts f USING (event_id)
)
SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS day, count(*) AS valid_records,
       count(*) FILTER (WHERE is_first) AS first_copies,
       count(*) FILTER (WHERE NOT is_first) AS repeats,
       count(*) FILTER (WHERE NOT is_first AND coalesce(same_value, false)) AS identical_repeats
FROM marked GROUP BY 1
