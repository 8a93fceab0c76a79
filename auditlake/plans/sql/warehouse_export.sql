-- The nulls, empty values and widths of each text column of the events.
-- DuckDB SQL, used to test the query.
WITH cells AS (
    SELECT * FROM audit_events UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        event_id, account_id, region, event_source, event_name, identity_type, principal,
        caller_account_id, access_key_id, source_ip, user_agent, error_code, error_message,
        request_parameters, response_elements
    ))
)
SELECT column_name,
       count(*) AS n_rows,
       count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       max(strlen(value))::INTEGER AS max_bytes,
       coalesce(sum(strlen(value)), 0)::BIGINT AS total_bytes
FROM cells
GROUP BY column_name
