-- The client's sdk, a member that the event dictionary lacks, of every clean event.
, sdk AS (
    SELECT event_id, json_extract(decode(value), '$.sdk') AS sdk FROM clean
)
SELECT event_id,
       CASE WHEN json_type(sdk, '$.name') = 'VARCHAR' THEN json_extract_string(sdk, '$.name') END AS sdk_name,
       CASE WHEN json_type(sdk, '$.build') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(sdk, '$.build') AS BIGINT) END AS sdk_build
FROM sdk
