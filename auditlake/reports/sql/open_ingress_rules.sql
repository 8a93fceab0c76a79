-- Firewall rules that were opened to the whole internet. DuckDB SQL, used to test the query.
WITH events AS (
    SELECT DISTINCT ON (event_id) * FROM audit_events ORDER BY event_id, delivered_at
), requests AS (
    SELECT *, CASE WHEN json_valid(request_parameters) THEN request_parameters::JSON END AS request
    FROM events WHERE event_name = 'AuthorizeIngress' AND error_code IS NULL
), lists AS (
    SELECT *, json_extract(request, '$.ipPermissions.items[*]') AS items FROM requests
), rules AS (
    SELECT *, unnest(items) AS rule, unnest(range(len(items)))::INTEGER AS rule_no FROM lists
)
SELECT event_id, rule_no, event_time, principal,
       CASE WHEN json_type(request, '$.groupId') = 'VARCHAR'
            THEN request ->> '$.groupId' END AS group_id,
       CASE WHEN json_type(rule, '$.ipProtocol') = 'VARCHAR'
            THEN rule ->> '$.ipProtocol' END AS protocol,
       CASE WHEN regexp_full_match(rule ->> '$.fromPort', '[0-9]{1,5}')
            THEN (rule ->> '$.fromPort')::INTEGER END AS from_port,
       CASE WHEN regexp_full_match(rule ->> '$.toPort', '[0-9]{1,5}')
            THEN (rule ->> '$.toPort')::INTEGER END AS to_port
FROM rules
WHERE list_has_any(json_extract_string(rule, '$.ipRanges.items[*].cidrIp'), ['0.0.0.0/0', '::/0'])
