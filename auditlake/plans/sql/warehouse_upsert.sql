-- The event table after merging the flat lines into the loaded events.
-- DuckDB SQL, used to test the query.
WITH records AS (
    SELECT *, line::JSON AS record FROM flat_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
), arrivals AS (
    SELECT written_at, flat_key, line_no,
           CASE WHEN json_type(record, '$.eventID') = 'VARCHAR'
                THEN record ->> '$.eventID' END AS event_id,
           CASE WHEN json_type(record, '$.eventTime') = 'VARCHAR'
                THEN record ->> '$.eventTime' END AS time_text,
           CASE WHEN json_type(record, '$.eventName') = 'VARCHAR'
                THEN record ->> '$.eventName' END AS event_name,
           CASE WHEN json_type(record, '$.errorCode') = 'VARCHAR'
                THEN record ->> '$.errorCode' END AS error_code
    FROM records
), source AS (
    SELECT DISTINCT ON (event_id) event_id,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\dZ')
                 AND time_text NOT LIKE '0000%'
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS event_time,
       event_name, error_code
    FROM arrivals WHERE event_id <> ''
    ORDER BY event_id, written_at DESC, flat_key DESC, line_no DESC
), target AS (
    SELECT DISTINCT ON (event_id) event_id, event_time, event_name, error_code
    FROM audit_events ORDER BY event_id, delivered_at DESC
)
SELECT source.*,
       CASE WHEN target.event_id IS NULL THEN 'inserted'
            WHEN source.event_time IS DISTINCT FROM target.event_time
                OR source.event_name IS DISTINCT FROM target.event_name
                OR source.error_code IS DISTINCT FROM target.error_code THEN 'updated'
            ELSE 'unchanged' END AS change
FROM source LEFT JOIN target ON source.event_id = target.event_id
UNION ALL
SELECT *, 'unchanged' FROM target ANTI JOIN source USING (event_id)
