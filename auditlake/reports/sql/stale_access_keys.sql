-- The uses and the status of each key of the inventory. DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), uses AS (
    SELECT DISTINCT ON (access_key_id)
           access_key_id, count(*) OVER (PARTITION BY access_key_id) AS n_uses,
           event_time AS last_used_at, event_source AS last_service
    FROM events
    ORDER BY access_key_id, event_time DESC, event_id DESC
)
SELECT access_key_id, principal, coalesce(n_uses, 0) AS n_uses, last_used_at, last_service,
       CASE WHEN last_used_at > disabled_at THEN 'used_after_disable'
            WHEN disabled_at IS NOT NULL THEN 'disabled'
            WHEN last_used_at >= '2024-03-18' THEN 'active'
            WHEN created_at >= '2024-03-18' THEN 'new'
            ELSE 'stale' END AS status
FROM access_keys LEFT JOIN uses USING (access_key_id)
