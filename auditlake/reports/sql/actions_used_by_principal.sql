-- The actions that each user and role used, or was only denied, per service.
-- DuckDB SQL, used to test the query.
WITH actions AS (
    SELECT principal, event_source,
           coalesce(list(DISTINCT event_name) FILTER (error_code IS NULL), []) AS used,
           coalesce(list(DISTINCT event_name) FILTER (error_code = 'AccessDenied'), []) AS denied,
           max(event_time) FILTER (error_code IS NULL) AS last_success_at
    FROM audit_events
    WHERE principal IS NOT NULL AND identity_type IN ('User', 'Role')
    GROUP BY principal, event_source
), refused AS (
    SELECT *, list_filter(denied, lambda name: NOT list_contains(used, name)) AS only_denied
    FROM actions
)
SELECT principal, event_source,
       coalesce(array_to_string(list_sort(used), ','), '') AS used_actions,
       coalesce(array_to_string(list_sort(only_denied), ','), '') AS denied_actions,
       len(used)::INTEGER AS n_used,
       last_success_at
FROM refused
