-- Fields of the flat records that change type from one day on, by type.
-- DuckDB SQL, used to test the query.
WITH records AS (
    SELECT *, line::JSON AS record FROM flat_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)
SELECT flat_key, line_no,
       CASE WHEN json_type(record, '$.apiVersion') = 'VARCHAR'
            THEN record ->> '$.apiVersion' END AS api_version_string,
       CASE WHEN json_type(record, '$.apiVersion') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.apiVersion' AS BIGINT) END AS api_version_long,
       CASE WHEN json_type(record, '$.edgeDetails') = 'VARCHAR'
            THEN record ->> '$.edgeDetails' END AS edge_string,
       CASE WHEN json_type(record, '$.edgeDetails.site') = 'VARCHAR'
            THEN record ->> '$.edgeDetails.site' END AS edge_site,
       CASE WHEN json_type(record, '$.tlsDetails.tlsVersion') = 'VARCHAR'
            THEN record ->> '$.tlsDetails.tlsVersion' END AS tls_version
FROM records
