-- The resources that each action touches, by type. DuckDB SQL, used to test the query.
WITH records AS (
    SELECT *, line::JSON AS record FROM flat_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
), resources AS (
    SELECT *, unnest(json_extract(record, '$.resources[*]')) AS resource FROM records
)
SELECT CASE WHEN json_type(record, '$.eventName') = 'VARCHAR'
            THEN record ->> '$.eventName' END AS event_name,
       CASE WHEN json_type(resource, '$.type') = 'VARCHAR'
            THEN resource ->> '$.type' END AS resource_type,
       count(DISTINCT (flat_key, line_no)) AS n_records,
       count(*) AS n_resources,
       count(DISTINCT resource ->> '$.ARN')
           FILTER (json_type(resource, '$.ARN') = 'VARCHAR') AS n_distinct_arns,
       sum(len(list_filter(
           json_extract(resource, '$.labels[*]'), lambda label: json_type(label) = 'VARCHAR'
       )))::BIGINT AS n_labels
FROM resources
WHERE json_type(resource) = 'OBJECT'
GROUP BY event_name, resource_type
