-- The role assumption that began each temporary key's chain.
-- DuckDB SQL, used to test the query.
WITH RECURSIVE events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), responses AS (
    SELECT *, CASE WHEN json_valid(response_elements) THEN response_elements::JSON END AS response
    FROM events WHERE event_name = 'AssumeRole' AND error_code IS NULL
), issues AS (
    SELECT DISTINCT ON (issued_key) response ->> '$.credentials.accessKeyId' AS issued_key, *
    FROM responses
    WHERE json_type(response, '$.credentials.accessKeyId') = 'VARCHAR'
    ORDER BY issued_key, event_time, event_id
), chains AS (
    SELECT issued_key, event_id AS origin_event_id, principal AS origin_principal,
           identity_type AS origin_type, 1 AS depth
    FROM issues
    WHERE access_key_id IS NULL OR access_key_id NOT IN (SELECT issued_key FROM issues)
    UNION ALL
    SELECT issues.issued_key, origin_event_id, origin_principal, origin_type, depth + 1
    FROM issues JOIN chains ON issues.access_key_id = chains.issued_key
)
SELECT issued_key, origin_event_id, origin_principal, origin_type, depth
FROM issues LEFT JOIN chains USING (issued_key)
