-- The last policy of each bucket and its statements that allow everyone.
-- DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), requests AS (
    SELECT *, CASE WHEN json_valid(request_parameters) THEN request_parameters::JSON END AS request
    FROM events WHERE event_name = 'PutBucketPolicy' AND error_code IS NULL
), latest AS (
    SELECT DISTINCT ON (bucket_name)
           request ->> '$.bucketName' AS bucket_name, event_id, event_time, principal,
           request ->> '$.policy' AS policy
    FROM requests
    WHERE json_type(request, '$.bucketName') = 'VARCHAR'
    ORDER BY bucket_name, event_time DESC, event_id DESC
), policies AS (
    SELECT *, coalesce(json_extract(CASE WHEN json_valid(policy) THEN policy::JSON END, '$.Statement[*]'), [])
        AS statements
    FROM latest
)
SELECT bucket_name, event_id, event_time AS set_at, principal AS set_by,
       len(list_filter(statements, lambda s: json_type(s) = 'OBJECT'))::INTEGER AS n_statements,
       len(list_filter(
           statements, lambda s: (s ->> '$.Effect') = 'Allow' AND (s ->> '$.Principal') = '*'
       ))::INTEGER AS n_public
FROM policies
