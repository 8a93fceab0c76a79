-- Which flat records have the two unwanted keys in mixed case.
-- DuckDB SQL, used to test the query.
WITH records AS (
    SELECT *, line::JSON AS record FROM flat_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)
SELECT flat_key,
       line_no,
       json_exists(record, '$.responseElements.version') AS has_version,
       json_exists(record, '$.requestParameters.maxItems') AS has_max_items,
       coalesce(json_type(record, '$.responseElements.version') = 'NULL', false) AS version_is_null
FROM records
