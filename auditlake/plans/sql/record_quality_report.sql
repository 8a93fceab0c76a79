-- The flat lines by day and by the first check that they fail.
-- DuckDB SQL, used to test the query.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS record FROM flat_lines
), typed AS (
    SELECT *,
           CASE WHEN json_type(record, '$.eventID') = 'VARCHAR'
                THEN record ->> '$.eventID' END AS event_id,
           CASE WHEN json_type(record, '$.eventTime') = 'VARCHAR'
                THEN record ->> '$.eventTime' END AS time_text,
           CASE WHEN json_type(record, '$.eventName') = 'VARCHAR'
                THEN record ->> '$.eventName' END AS event_name
    FROM parsed
), timed AS (
    SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\dZ')
                 AND time_text NOT LIKE '0000%'
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS event_time
    FROM typed
), faults AS (
    SELECT *,
           CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN coalesce(event_id, '') = '' THEN 'bad_id'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN coalesce(event_name, '') = '' THEN 'bad_name' END AS fault
    FROM timed
), verdicts AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY fault, event_id ORDER BY written_at, flat_key, line_no
    ) > 1 THEN 'repeat' ELSE 'ok' END) AS verdict
    FROM faults
)
SELECT written_at::DATE AS day, verdict, count(*) AS n_lines, count(DISTINCT flat_key) AS n_files
FROM verdicts
GROUP BY day, verdict
