-- All pairs of callers whose sets of resources have a Jaccard similarity of 0.5 or more.
-- DuckDB SQL, used to test the query.
WITH touched AS (
    SELECT principal, unnest(resources) AS resource
    FROM audit_events WHERE principal IS NOT NULL AND error_code IS NULL
), sets AS (
    SELECT principal, list(DISTINCT resource.arn) AS arns
    FROM touched
    WHERE resource.arn IS NOT NULL AND resource.type IS DISTINCT FROM 'Object'
    GROUP BY principal
    HAVING count(DISTINCT resource.arn) >= 3
)
SELECT a.principal AS principal_a, b.principal AS principal_b,
       len(list_intersect(a.arns, b.arns))::INTEGER AS n_shared,
       n_shared / (len(a.arns) + len(b.arns) - n_shared) AS jaccard
FROM sets a JOIN sets b ON a.principal < b.principal
WHERE jaccard >= 0.5
